-- Per channel: visitors whose first paid click it was, and whose last.
with paid as (
    select visitor_id, visit_date, source, medium, campaign
    from sessions
    where medium is not null and medium <> 'organic' and visitor_id is not null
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
),

touches as (
    select source, medium, campaign, 1 as is_first from firsts where rn = 1
    union all
    select source, medium, campaign, 0 as is_first from lasts where rn = 1
)

select
    source as utm_source,
    medium as utm_medium,
    campaign as utm_campaign,
    cast(sum(is_first) as bigint) as first_touch_visitors,
    cast(sum(1 - is_first) as bigint) as last_touch_visitors
from touches
group by 1, 2, 3
order by last_touch_visitors desc
