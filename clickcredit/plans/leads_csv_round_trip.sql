-- The lead table as a CSV export returns it: timestamps to milliseconds.
select
    lead_id,
    visitor_id,
    date_trunc('millisecond', created_at) as created_at,
    amount,
    closing_reason,
    status_id,
    learning_format
from leads
