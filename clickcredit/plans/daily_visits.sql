-- Visits per calendar day with the Monday of its week.
with d as (
    select cast(visit_date as date) as day, visitor_id
    from sessions
)

select
    cast(date_trunc('week', day) as date) as start_week,
    strftime(day, '%Y-%m-%d') as dates,
    cast(count(visitor_id) as bigint) as count_visitor
from d
group by day
