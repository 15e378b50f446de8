-- Leads that became paid deals.
select * from leads
where status_id = 142
