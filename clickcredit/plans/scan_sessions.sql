-- The stored sessions table, every row as stored.
select * from sessions
