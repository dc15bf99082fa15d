-- The complete at-risk months of every vintage and date, with purpose and channel recoded.
-- needs: exposures
WITH recoded AS (
    SELECT * REPLACE (
        regexp_replace(loan_purpose, '^[CN]$', 'R') AS loan_purpose,
        regexp_replace(channel, '^[TCB]$', 'TPO') AS channel
    )
    FROM exposures
    WHERE loan_purpose != 'U' AND COLUMNS(['loan_age', 'ccltv', 'sato', 'channel']) IS NOT NULL
)
SELECT *, (loan_purpose = 'R')::INT AS loan_purpose_r, (channel = 'TPO')::INT AS channel_tpo FROM recoded
