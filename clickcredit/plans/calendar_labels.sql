-- Calendar labels of each visit day.
with d as (
    select distinct cast(visit_date as date) as visit_day
    from sessions
    where visit_date is not null
)

select
    visit_day,
    strftime(visit_day, '%Y-%m-%d') as date_text,
    cast(date_trunc('week', visit_day) as date) as week_start,
    rpad(dayname(visit_day), 9, ' ') as day_week,
    cast(dayofweek(visit_day) + 1 as varchar) as day_week_number,
    cast(isodow(visit_day) as integer) as iso_weekday,
    rpad(monthname(visit_day), 9, ' ') as month_name
from d
