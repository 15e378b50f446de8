-- 90th percentile (discrete) of whole days from visit day to each later lead.
with pairs as (
    select
        s.source as utm_source,
        s.medium as utm_medium,
        datediff('day', cast(s.visit_date as date), cast(l.created_at as date)) as days
    from sessions as s
    left join leads as l
        on s.visitor_id = l.visitor_id
        and s.visit_date <= l.created_at
)

select
    utm_source,
    utm_medium,
    cast(percentile_disc(0.9) within group (order by days) as integer) as days_to_lead
from pairs
group by 1, 2
order by 3 desc nulls last
