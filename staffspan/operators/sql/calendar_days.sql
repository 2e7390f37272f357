SELECT DATE '2021-01-01' + range::INT AS calendar_date
FROM range(DATE '2028-01-01' - DATE '2021-01-01')
