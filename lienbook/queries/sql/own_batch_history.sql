-- The history rows that came in the same batch as their loan.
-- needs: originations, history as whole_history
SELECT * FROM whole_history SEMI JOIN originations USING (agency_id, loan_sequence_number, batch)
