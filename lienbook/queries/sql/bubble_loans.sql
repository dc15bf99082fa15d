-- needs: weighted_loans
SELECT * FROM weighted_loans WHERE vintage BETWEEN 2005 AND 2007
