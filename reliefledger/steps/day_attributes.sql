-- Adds the calendar's columns. Reads a relation called days, which has a full_date.
SELECT strftime(full_date, '%Y%m%d')::INT AS date_key,
       *,
       year(full_date)::INT AS year,
       month(full_date)::INT AS month,
       printf('%-9s', monthname(full_date)) AS month_name,
       day(full_date)::INT AS day,
       quarter(full_date)::INT AS quarter,
       dayofweek(full_date)::INT AS day_of_week,
       printf('%-9s', dayname(full_date)) AS day_name,
       isodow(full_date) > 5 AS is_weekend,
       weekofyear(full_date)::INT AS week_of_year
FROM days
