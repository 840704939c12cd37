"""DataFrame-to-DataFrame transformations. Publishing the output is left to the jobs.

- Single-slice queries: ``slicing``, built on ``selectors``, ``presentation``, ``classifications``
  and ``territory``.
- Batch requests: ``calls``, ``paths``, ``matching``, ``answers``, ``sizes``.
- Saved responses: ``replies``, ``wide``, ``statements``, ``harvest``.
- Catalog: ``catalog``, ``inventory``, ``pages``, ``refreshing``, ``search``, ``subjects``.
- Record-level data: ``microdata``, ``building``, ``sketches``, ``calibration``.
- Analysis: ``series``, ``forecasting``, ``regional``, ``clustering``, ``totals``, ``recovery``,
  ``imputation``.

Most are lazy and only build a query plan. Those that iterate or reuse a result run Spark jobs
eagerly and checkpoint intermediate results under ``spark.checkpoint.dir``.
"""
