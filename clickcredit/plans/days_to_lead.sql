-- Whole days from the visit day to each later lead of the visitor.
select
    s.visitor_id,
    cast(s.visit_date as date) as visit_day,
    s.source as utm_source,
    s.medium as utm_medium,
    l.lead_id,
    cast(datediff('day', cast(s.visit_date as date), cast(l.created_at as date)) as integer) as days
from sessions as s
join leads as l
    on s.visitor_id = l.visitor_id
    and s.visit_date <= l.created_at
