-- Paid visits from vk and yandex.
select * from sessions as s
where s.medium is not null and s.medium <> 'organic' and s.source in ('vk', 'yandex')
