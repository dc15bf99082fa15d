-- needs: modelled_months
SELECT agency_id, record_id, loan_sequence_number, date, loan_age, credit_score, ccltv, dti, loan_purpose, channel,
    loan_purpose_r, channel_tpo, sato, defaulted
FROM modelled_months
WHERE vintage BETWEEN 2005 AND 2007 AND date BETWEEN '2009-01-01' AND '2010-12-01'
