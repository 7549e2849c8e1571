-- Each account's list on 2024-10-01 against its list from all orders, summed up by area.
-- Uses: suggestion_changes
WITH lists AS (
    SELECT area_id, customer_id,
           coalesce(list(product_id ORDER BY old_rank) FILTER (old_rank IS NOT NULL), []) AS old_list,
           coalesce(list(product_id ORDER BY new_rank) FILTER (new_rank IS NOT NULL), []) AS new_list
    FROM suggestion_changes JOIN accounts USING (customer_id)
    GROUP BY area_id, customer_id
)
SELECT area_id, count(*) AS customers,
       count(*) FILTER (old_list <> new_list) AS changed_lists,
       count(*) FILTER (old_list[1] IS DISTINCT FROM new_list[1]) AS changed_firsts,
       sum(len(list_intersect(old_list, new_list))) / nullif(sum(len(old_list)), 0) AS kept_share
FROM lists
GROUP BY area_id
