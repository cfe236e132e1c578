"""DataFrame transformations that can be chained with ``DataFrame.transform``.

* General-purpose operators that handle key skew: ``frames``, ``keyed``, ``ordered``,
  ``timeline``, ``nearest`` and ``nearest_search``.
* Requests and responses: ``requests``, ``free_text_dates``, ``outcomes``,
  ``prediction_answers``, ``weather_answers``, ``demand`` and ``health``.
* Predictions: ``predictions``, ``deliveries``, ``prediction_audits`` and ``verification``.
* Provider responses: ``blocks``, ``series``, ``reply_cache`` and ``fetch_plan``.
* Hourly history: ``history``, ``upserts``, ``quality``, ``rollups``, ``heat``, ``rain`` and
  ``rain_systems``.

Most transformations are lazy and only build a query plan. Those that need input statistics, or
read their input several times, trigger Spark jobs when called.
"""
