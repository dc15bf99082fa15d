-- The rows of known loans that carry any zero-balance code.
-- needs: originations, history
SELECT agency_id, record_id, loan_sequence_number,
    row_number() OVER (PARTITION BY agency_id, loan_sequence_number ORDER BY date, record_id)::INT AS event_number,
    date, end_code AS zero_balance_code, ended_on AS zero_balance_date, last_paid_installment_date,
    mi_recoveries, net_sales_proceeds, non_mi_recoveries, expenses, legal_costs, maintenance_costs,
    taxes_and_insurance, miscellaneous_expenses, actual_loss_calculation, modification_cost, foreclosure_date,
    disposition_date, foreclosure_costs, preservation_and_repair_costs, asset_recovery_costs, associated_taxes,
    net_sale_proceeds, credit_enhancement_proceeds, repurchase_make_whole_proceeds, other_foreclosure_proceeds,
    non_interest_bearing_upb, principal_forgiveness_upb, repurchase_make_whole_proceeds_flag,
    foreclosure_principal_write_off_amount, servicing_activity_indicator
FROM history SEMI JOIN originations USING (agency_id, loan_sequence_number)
WHERE history.zero_balance_code IS NOT NULL
