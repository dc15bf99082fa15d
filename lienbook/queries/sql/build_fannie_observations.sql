-- needs: observations
SELECT * EXCLUDE (agency_id) FROM observations WHERE agency_id = 0
