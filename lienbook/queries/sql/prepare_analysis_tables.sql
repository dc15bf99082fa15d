-- needs: default_rates_by_vintage, monthly_default_rates_by_bucket, loan_level_default_rates, bucketed_default_rates
-- needs: defaults_by_seller, defaults_by_state, defaults_by_msa, msa_names, msa_county_mapping
WITH sizes (table_name, row_count, balance) AS (
    SELECT 'default_rates_by_vintage', count(*), sum(original_balance) FROM default_rates_by_vintage
    UNION ALL SELECT 'monthly_default_rates_by_bucket', count(*), sum(denom) FROM monthly_default_rates_by_bucket
    UNION ALL SELECT 'loan_level_default_rates', count(*), sum(previous_weight) FROM loan_level_default_rates
    UNION ALL SELECT 'bucketed_default_rates', count(*), sum(denom) FROM bucketed_default_rates
    UNION ALL SELECT 'defaults_by_seller', count(*), sum(original_balance) FROM defaults_by_seller
    UNION ALL SELECT 'defaults_by_state', count(*), sum(balance) FROM defaults_by_state
    UNION ALL SELECT 'defaults_by_msa', count(*), sum(balance) FROM defaults_by_msa
    UNION ALL SELECT 'msa_names', count(*), NULL FROM msa_names
    UNION ALL SELECT 'msa_county_mapping', count(*), NULL FROM msa_county_mapping
)
SELECT table_name, row_count, balance::DECIMAL(24, 2) AS total_balance FROM sizes
