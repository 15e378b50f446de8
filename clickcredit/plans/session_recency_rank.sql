-- Paid visits numbered newest first within each visitor.
select
    s.visitor_id,
    s.visit_date,
    s.source,
    s.medium,
    s.campaign,
    cast(row_number() over (
        partition by s.visitor_id
        order by
            s.visit_date desc nulls first,
            s.source asc nulls last,
            s.medium asc nulls last,
            s.campaign asc nulls last
    ) as integer) as rang
from sessions as s
where s.medium is not null and s.medium <> 'organic'
