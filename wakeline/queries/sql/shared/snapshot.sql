source_rows AS (
    SELECT -3 AS stage, 'cart_info' AS table_name, id, create_time, operate_time, 'cart_price' AS money_name,
        (cart_price * 100)::BIGINT AS cents,
        MAP {
            'user_id': user_id, 'sku_id': sku_id::VARCHAR, 'sku_num': sku_num::VARCHAR, 'sku_name': sku_name,
            'is_ordered': is_ordered::VARCHAR, 'order_time': floor(epoch_us(order_time) * 0.001)::VARCHAR
        } AS plain_fields
    FROM cart_info
    UNION ALL
    SELECT -2, 'sku_info', id, create_time, operate_time, 'price', (price * 100)::BIGINT,
        MAP {
            'sku_name': sku_name, 'stock': stock::VARCHAR, 'brand_id': brand_id::VARCHAR,
            'category_id': category_id::VARCHAR, 'is_sale': is_sale::VARCHAR, 'sku_desc': sku_desc
        }
    FROM sku_info
    UNION ALL
    SELECT -1, 'user_info', id, create_time, operate_time, 'balance', (balance * 100)::BIGINT,
        MAP {
            'login_name': login_name, 'nick_name': nick_name, 'user_level': user_level::VARCHAR,
            'legacy_tag': legacy_tag
        }
    FROM user_info
),
snapshot_reads AS (
    SELECT 'shop' AS db_name, table_name, id::VARCHAR AS key_text, 'r' AS op, [0, 0, -1] AS place,
        [stage, 0, 0, -1, id] AS log_order,
        length(bin(IF(cents < 0, ~cents, cents))) // 8 + 1 AS money_bytes,
        map_concat(plain_fields, MAP {
            'id': id::VARCHAR,
            'create_time': floor(epoch_us(create_time) * 0.001)::VARCHAR,
            'operate_time': floor(epoch_us(operate_time) * 0.001)::VARCHAR,
            money_name: to_base64(unhex(right(lpad(hex(cents), 16, '0'), 2 * money_bytes)))
        }) AS new_image
    FROM source_rows
),
synced_changes AS (
    SELECT db_name, table_name, op, place, log_order, old_image, new_image FROM row_changes
    WHERE regexp_full_match(db_name, 'shop(_[0-9]+)?')
    UNION ALL
    SELECT db_name, table_name, op, place, log_order, NULL, new_image FROM snapshot_reads
)
