-- needs: own_batch_history as history, batch_totals
SELECT * EXCLUDE (agency_id, current_balance) FROM batch_totals WHERE agency_id = 0
