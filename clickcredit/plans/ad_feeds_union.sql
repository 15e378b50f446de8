-- Both feeds' spend lines stacked.
select * from vk_ads
union all
select * from ya_ads
