-- needs: history
SELECT agency_id, loan_sequence_number, reporting_period, record_id, current_upb, behind AS dq_status,
    end_code AS zero_balance_code
FROM history
QUALIFY row_number() OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY date DESC, record_id DESC) = 1
