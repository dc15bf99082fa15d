-- The loan table with its ids, for loan numbers of twelve digits or capitals.
-- needs: enriched_loans, extend_servicers
SELECT
    xor(
        list_reduce(
            [strpos('123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', symbol) FOR symbol IN split(loan_sequence_number, '')],
            lambda so_far, digit: so_far * 36 + digit
        ),
        -agency_id
    ) AS id,
    enriched_loans.*,
    (SELECT id FROM extend_servicers WHERE name = seller_name) AS seller_id,
    (SELECT id FROM extend_servicers WHERE name = servicer_name) AS servicer_id
FROM enriched_loans
