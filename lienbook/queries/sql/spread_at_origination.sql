-- Each loan's note rate over the market rate two months before its first payment.
-- needs: originations
SELECT agency_id, loan_sequence_number,
    if(original_loan_term <= 180, zero_point_rate_15_year, zero_point_rate_30_year) AS market_rate,
    original_interest_rate - market_rate AS sato
FROM originations LEFT JOIN mortgage_rates ON rate_month = first_payment_date - to_months(2)
