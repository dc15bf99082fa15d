-- The loans whose first termination was a sale with known proceeds.
-- needs: originations, history, zero_balance_observations
WITH balances AS (
    SELECT agency_id, record_id,
        last_value(if(current_upb > 0, current_upb, NULL) IGNORE NULLS)
            OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY date, record_id) AS owed
    FROM history
), sales AS (
    SELECT agency_id, loan_sequence_number, batch, vintage, date, zero_balance_code, owed,
        if(
            agency_id = 0,
            [foreclosure_costs, preservation_and_repair_costs, asset_recovery_costs, miscellaneous_expenses,
                associated_taxes],
            [-expenses]
        ) AS spent,
        if(
            agency_id = 0,
            [net_sale_proceeds, credit_enhancement_proceeds, repurchase_make_whole_proceeds,
                other_foreclosure_proceeds],
            [net_sales_proceeds, mi_recoveries, non_mi_recoveries]
        ) AS received
    FROM zero_balance_observations
    JOIN originations USING (agency_id, loan_sequence_number)
    JOIN balances USING (agency_id, record_id)
    WHERE event_number = 1 AND zero_balance_code IN (2, 3, 9, 15) AND received[1] IS NOT NULL AND owed IS NOT NULL
)
SELECT * EXCLUDE (spent, received), ifnull(list_sum(spent), 0) AS spent, list_sum(received) AS received FROM sales
