-- Loans with the part of their balance that defaulted.
-- needs: enriched_loans
SELECT *, if(first_serious_dq_date IS NULL, 0, original_upb) AS defaulted_upb, original_upb::DOUBLE AS weight
FROM enriched_loans
