-- Number of leads.
select cast(count(lead_id) as bigint) as count_leads from leads
