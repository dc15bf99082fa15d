-- The points of the study's descriptive charts.
-- needs: vintage_report, default_curve_by_fico, default_curve_by_ltv, default_rate_by_month
WITH points (chart, x, y, plotted) AS (
    SELECT 'default_rate_by_vintage', vintage::TEXT, default_rate, true FROM vintage_report
    UNION ALL SELECT 'volume_by_vintage', vintage::TEXT, volume_billions, true FROM vintage_report
    UNION ALL SELECT 'credit_score_by_vintage', vintage::TEXT, credit_score, true FROM vintage_report
    UNION ALL SELECT 'default_curve_by_fico', fico_bucket::TEXT, annualized_rate, above_floor FROM default_curve_by_fico
    UNION ALL SELECT 'default_curve_by_ltv', current_ltv_bucket::TEXT, annualized_rate, above_floor
        FROM default_curve_by_ltv
    UNION ALL SELECT 'default_rate_by_month', date::TEXT, annualized_rate, true FROM default_rate_by_month
)
SELECT * FROM points WHERE x IS NOT NULL
