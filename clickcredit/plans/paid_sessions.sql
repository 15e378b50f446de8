-- Visits competing for paid attribution.
select * from sessions as s
where s.medium is not null and s.medium <> 'organic'
