-- The stored ya_ads table, every row as stored.
select * from ya_ads
