-- Each visitor's first paid click next to the last one: rank the paid visits
-- of a visitor oldest first and newest first, and join the two first rows.
with paid as (
    select visitor_id, visit_date, source, medium, campaign
    from sessions
    where medium is not null and medium <> 'organic'
),

firsts as (
    select
        *,
        row_number() over (
            partition by visitor_id
            order by
                visit_date asc nulls last,
                source asc nulls first,
                medium asc nulls first,
                campaign asc nulls first
        ) as rn
    from paid
),

lasts as (
    select
        *,
        row_number() over (
            partition by visitor_id
            order by
                visit_date desc nulls first,
                source desc nulls last,
                medium desc nulls last,
                campaign desc nulls last
        ) as rn
    from paid
)

select
    f.visitor_id,
    f.visit_date as first_visit_date,
    f.source as first_source,
    f.medium as first_medium,
    f.campaign as first_campaign,
    l.visit_date as last_visit_date,
    l.source as last_source,
    l.medium as last_medium,
    l.campaign as last_campaign
from firsts as f
join lasts as l
    on f.visitor_id is not distinct from l.visitor_id
where f.rn = 1 and l.rn = 1
