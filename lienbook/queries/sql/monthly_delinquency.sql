-- needs: history
SELECT agency_id, reporting_period, count(*) AS reports, count(*) FILTER (behind >= 2) AS serious_reports,
    ifnull(sum(current_upb), 0)::DECIMAL(24, 2) AS balance,
    ifnull(sum(current_upb) FILTER (behind >= 2), 0)::DECIMAL(24, 2) AS serious_balance
FROM (SELECT DISTINCT agency_id, loan_sequence_number, reporting_period, dq_status, behind, current_upb FROM history)
GROUP BY ALL
