-- The panel with each month's house-price level, loan-to-value, rate incentive and place relative to first default.
-- needs: loan_monthly, monthly_hpi
SELECT loan_monthly.*, hpi,
    ifnull(ocltv, oltv)::DOUBLE * hpi_at_origination / hpi / nullif(original_upb, 0) AS ltv_per_dollar,
    ltv_per_dollar * previous_weight AS ccltv,
    original_interest_rate - if(original_loan_term <= 180, zero_point_rate_15_year, zero_point_rate_30_year)
        AS incentive,
    (date > first_serious_dq_date) IS NOT TRUE AS is_at_risk,
    (date IS NOT DISTINCT FROM first_serious_dq_date)::INT AS defaulted
FROM loan_monthly
LEFT JOIN monthly_hpi USING (hpi_index_id, date)
LEFT JOIN mortgage_rates ON rate_month = date
