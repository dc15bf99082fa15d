-- needs: originations
WITH links (agency_id, old_number, new_number) AS (
    SELECT 0, pre_harp_loan_sequence_number, post_harp_loan_sequence_number FROM fannie_harp_mapping
    UNION
    SELECT 1, pre_harp_loan_sequence_number, loan_sequence_number
    FROM freddie_originations
    WHERE pre_harp_loan_sequence_number IS NOT NULL
), judged AS (
    SELECT links.*, [
        if(count(*) OVER (PARTITION BY links.agency_id, new_number) > 1, 'repeated_new', NULL),
        if(count(*) OVER (PARTITION BY links.agency_id, old_number) > 1, 'repeated_old', NULL),
        if(old_loan.batch IS NULL, 'unknown_old', NULL),
        if(new_loan.batch IS NULL, 'unknown_new', NULL),
        if(new_loan.batch != 'HARP', 'outside_harp', NULL)
    ] AS problems
    FROM links
    LEFT JOIN originations old_loan
        ON old_loan.agency_id = links.agency_id AND old_loan.loan_sequence_number = old_number
    LEFT JOIN originations new_loan
        ON new_loan.agency_id = links.agency_id AND new_loan.loan_sequence_number = new_number
)
SELECT * FROM (SELECT * EXCLUDE (problems), unnest(problems) AS problem FROM judged) WHERE problem IS NOT NULL
UNION ALL
SELECT agency_id, NULL, loan_sequence_number, 'unlinked'
FROM originations ANTI JOIN links ON links.agency_id = originations.agency_id AND new_number = loan_sequence_number
WHERE batch = 'HARP'
