-- needs: exposures
SELECT agency_id, record_id, loan_sequence_number, vintage, date, loan_age, credit_score, ccltv, dti, sato,
    loan_purpose, channel, defaulted, previous_weight
FROM exposures
WHERE vintage BETWEEN 2005 AND 2007 AND date BETWEEN '2009-01-01' AND '2010-12-01'
