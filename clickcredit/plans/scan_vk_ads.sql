-- The stored vk_ads table, every row as stored.
select * from vk_ads
