-- Lender names numbered in order of first appearance.
WITH mentions (name, first_agency_id, first_batch, first_role) AS (
    SELECT servicer_name, 0, batch, 'servicer' FROM fannie_performance
    UNION SELECT seller_name, 0, batch, 'seller' FROM fannie_acquisitions
    UNION SELECT servicer_name, 1, batch, 'servicer' FROM freddie_originations
    UNION SELECT seller_name, 1, batch, 'seller' FROM freddie_originations
), firsts AS (
    SELECT * FROM mentions
    WHERE name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY first_agency_id, first_batch, first_role = 'seller') = 1
)
SELECT row_number() OVER (ORDER BY first_agency_id, first_batch, first_role = 'seller', name) AS id, * FROM firsts
