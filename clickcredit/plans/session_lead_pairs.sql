-- Every visit with every lead of its visitor, whatever their times.
select
    s.visitor_id,
    s.visit_date,
    s.source as utm_source,
    s.medium as utm_medium,
    s.campaign as utm_campaign,
    l.lead_id,
    l.created_at,
    l.amount,
    l.closing_reason,
    l.status_id,
    l.learning_format
from sessions as s
left join leads as l
    on s.visitor_id = l.visitor_id
