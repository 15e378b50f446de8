-- Leads at any CRM stage.
select * from leads
where status_id is not null
