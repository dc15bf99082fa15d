-- needs: liquidated_loans
SELECT agency_id, vintage, zero_balance_code, count(*) AS loans, sum(owed)::DECIMAL(24, 2) AS exposure,
    sum(spent)::DECIMAL(24, 2) AS costs, sum(received)::DECIMAL(24, 2) AS recoveries,
    (exposure + costs - recoveries) / exposure AS severity
FROM liquidated_loans
GROUP BY agency_id, vintage, zero_balance_code
