WITH r AS (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)
SELECT product_id, product_name, category, base_price,
       CASE WHEN regexp_full_match(calories, '[0-9]+') THEN TRY_CAST(calories AS INTEGER) END AS calories_value,
       list_filter(list_transform(string_split(coalesce(allergens, ''), '|'), lambda a: trim(a)), lambda a: a <> '') AS allergen_list,
       dietary_tags, product_id IN (SELECT product_id FROM r) AS repeated_id
FROM products
