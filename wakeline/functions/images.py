"""Row images: maps from field name to string value, which let tables of any schema share one DataFrame."""

# The image that identifies a changed row. Deletes only have a before image.
IMAGE = "IF(op = 'd', before, after)"


def image_text(image: str) -> str:
    """Format a row image as ``{a=1, b=null}``, sorted by field name. A null image yields null."""
    pairs = (
        f"transform(sort_array(map_entries({image})), "
        "field -> concat(field.key, '=', coalesce(field.value, 'null')))"
    )
    return f"concat('{{', array_join({pairs}, ', '), '}}')"


def key_text(key_image: str) -> str:
    """Join primary key values with commas in field name order, returning null if the key is empty or has a null."""
    # Nulls sort first, so the first value is null if and only if the key is empty or incomplete.
    is_complete = f"get(sort_array(map_values({key_image})), 0) IS NOT NULL"
    return f"CASE WHEN {is_complete} THEN array_join(sort_array(map_entries({key_image})).value, ',') END"


def key_bucket(key: str) -> str:
    """Assign a key to a bucket: by range for integer keys, and by hash otherwise.

    Databases generate increasing keys and mostly update recent rows, so a batch touches only a few buckets.
    """
    numeric_key = rf"bigint(regexp_substr({key}, r'\A[0-9]{{1,18}}\z'))"
    return f"coalesce(shiftright({numeric_key}, 16), -1 - pmod(xxhash64({key}), 1024))"


def extract_row_key(image: str, field_name: str) -> str:
    """Look up ``field_name`` in a row image, returning null if the value is missing, null or empty."""
    return f"nullif(try_element_at({image}, {field_name}), '')"


def differing_fields(field_names: str, left: str, right: str) -> str:
    """Return the ``field_names`` whose values differ between two images. Missing fields are treated as null."""
    return f"filter({field_names}, name -> NOT (try_element_at({left}, name) <=> try_element_at({right}, name)))"
