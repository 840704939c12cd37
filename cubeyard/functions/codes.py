"""SQL builders for a single-column hash index from a cube's codes to values, for join-free lookups.

The n codes are hashed into about sqrt(n) buckets, so lookups stay cheap for long code lists.
"""


def build_code_index(entries: str) -> str:
    """Return SQL that builds an index from an array of ``struct<code, value>``."""
    max_bucket_id = f"int(sqrt(array_size({entries})))"
    bucket = f"filter({entries}, entry -> pmod(hash(entry.code), {max_bucket_id} + 1) = slot)"
    return f"""transform(transform(sequence(0, {max_bucket_id}), slot -> {bucket}),
                         bucket -> struct(bucket.code AS codes, bucket.value AS found))"""


def collect_code_index(code: str, value: str, where: str = "true") -> str:
    """Return a SQL aggregate that builds a ``code``-to-``value`` index for each group."""
    return build_code_index(
        f"collect_list(IF({where}, struct({code} AS code, {value} AS value), NULL))"
    )


def lookup_code(index: str, code: str) -> str:
    """Return SQL that looks up ``code``, yielding null if it is missing or the index is null."""
    bucket = f"get({index}, pmod(hash({code}), array_size({index})))"
    return f"get({bucket}.found, int(array_position({bucket}.codes, {code})) - 1)"
