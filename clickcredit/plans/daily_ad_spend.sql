-- Spend per feed and cell, the feeds stacked.
with ads as (
    select
        cast(campaign_date as date) as campaign_date,
        utm_source,
        utm_medium,
        utm_campaign,
        cast(sum(daily_spent) as bigint) as daily_spent
    from vk_ads
    group by 1, 2, 3, 4
    union all
    select
        cast(campaign_date as date) as campaign_date,
        utm_source,
        utm_medium,
        utm_campaign,
        cast(sum(daily_spent) as bigint) as daily_spent
    from ya_ads
    group by 1, 2, 3, 4
)

select * from ads
