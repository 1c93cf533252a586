SELECT fact_id, product_sk, time_sk,
       max(fact_id) OVER (
           PARTITION BY product_sk, time_sk, energy_100g, fat_100g, saturated_fat_100g, sugars_100g, salt_100g,
                        proteins_100g, fiber_100g, sodium_100g, nutriscore_grade, nova_group, ecoscore_grade
       ) AS kept_fact_id
FROM nutrition_snapshots
QUALIFY fact_id <> kept_fact_id
