-- Each change once, with its date parsed.
WITH hr_transactions AS (SELECT * FROM hr_updates) SELECT * FROM $typed_transactions
