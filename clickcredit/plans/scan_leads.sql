-- The stored leads table, every row as stored.
select * from leads
