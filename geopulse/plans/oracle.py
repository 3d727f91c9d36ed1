"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over views named ``geo_events``,
``late_events`` and ``city_centres``. They are written the plain way --
cross join and rank for the nearest city, a channel self-join for pairs,
recursive reachability for components -- so they check the Spark plans
independently of how those are built. ``ORACLES`` maps job names to them.
"""

from __future__ import annotations

from geopulse.functions.columns import CITY_TIMEZONES, DEFAULT_TIMEZONE

_MSG = r"'^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})'"
_ACT = (
    r"'^\s*(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,9}))?)?)?"
    r"(Z|[+-]\d{1,2}(?::?\d{2})?)?\s*$'"
)


def _g(text: str, pattern: str, i: int) -> str:
    return f"regexp_extract({text}, {pattern}, {i})"


def message_time_sql(text: str) -> str:
    """Leading Y-M-D h:m:s of ``text`` as a UTC timestamp, else NULL."""
    p = _MSG
    canon = (
        f"concat({_g(text, p, 1)}, '-', lpad({_g(text, p, 2)}, 2, '0'), '-', lpad({_g(text, p, 3)}, 2, '0'), ' ', "
        f"lpad({_g(text, p, 4)}, 2, '0'), ':', lpad({_g(text, p, 5)}, 2, '0'), ':', lpad({_g(text, p, 6)}, 2, '0'))"
    )
    return (
        f"(CASE WHEN regexp_matches({text}, {p}) AND TRY_CAST({_g(text, p, 4)} AS INT) < 24 "
        f"AND TRY_CAST({_g(text, p, 5)} AS INT) < 60 AND TRY_CAST({_g(text, p, 6)} AS INT) < 60 "
        f"THEN try_strptime({canon}, '%Y-%m-%d %H:%M:%S') END)"
    )


def action_time_sql(text: str) -> str:
    """Whole ISO-like stamp with optional fraction and offset as a UTC timestamp, else NULL."""
    p = _ACT
    h = f"coalesce(TRY_CAST(nullif({_g(text, p, 4)}, '') AS INT), 0)"
    mi = f"coalesce(TRY_CAST(nullif({_g(text, p, 5)}, '') AS INT), 0)"
    s = f"coalesce(TRY_CAST(nullif({_g(text, p, 6)}, '') AS INT), 0)"
    frac = _g(text, p, 7)
    micros = f"(CASE WHEN {frac} = '' THEN 0 ELSE CAST(rpad(left({frac}, 6), 6, '0') AS INT) END)"
    zone = _g(text, p, 8)
    digits = f"regexp_replace({zone}, '[^0-9]', '', 'g')"
    zh = f"(CASE WHEN length({digits}) > 2 THEN left({digits}, length({digits}) - 2) ELSE {digits} END)"
    zm = f"(CASE WHEN length({digits}) > 2 THEN right({digits}, 2) ELSE '0' END)"
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CASE WHEN left({zone}, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST({zh} AS INT) * 60 + CAST({zm} AS INT)) END)"
    )
    date = (
        f"try_strptime(concat({_g(text, p, 1)}, '-', lpad({_g(text, p, 2)}, 2, '0'), '-', "
        f"lpad({_g(text, p, 3)}, 2, '0')), '%Y-%m-%d')"
    )
    return (
        f"(CASE WHEN regexp_matches({text}, {p}) AND {h} < 24 AND {mi} < 60 AND {s} < 60 AND {date} IS NOT NULL "
        f"THEN {date} + to_hours({h}) + to_minutes({mi}) + to_seconds({s}) + to_microseconds({micros}) "
        f"- to_minutes({offset}) END)"
    )


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (
        f"(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) "
        f"* pow(sin(radians({lon2} - {lon1}) / 2), 2))"
    )
    a = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"(12742.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


_TZ = "CASE city " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in sorted(CITY_TIMEZONES.items())) + f" ELSE '{DEFAULT_TIMEZONE}' END"

MSG_TIME = f"coalesce({message_time_sql('event.datetime')}, {message_time_sql('event.message_ts')})"

# A plain decimal number, as the city coordinates must be written.
_DECIMAL = r"'^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$'"

CITIES_CTE = f"""
cities AS (
  SELECT * FROM (
    SELECT TRY_CAST(id AS INTEGER) AS id, city,
           CASE WHEN regexp_matches(replace(lat, ',', '.'), {_DECIMAL})
                THEN TRY_CAST(replace(lat, ',', '.') AS DOUBLE) END AS lat,
           CASE WHEN regexp_matches(replace(lng, ',', '.'), {_DECIMAL})
                THEN TRY_CAST(replace(lng, ',', '.') AS DOUBLE) END AS lng,
           {_TZ} AS timezone, idx
    FROM (SELECT *, row_number() OVER () AS idx FROM city_centres)
  ) WHERE lat IS NOT NULL AND lng IS NOT NULL
)"""


def _parsed_cte(source: str) -> str:
    return f"""
parsed AS (
  SELECT * FROM (
    SELECT CAST(event.message_id AS VARCHAR) AS message_id, CAST(event.message_from AS VARCHAR) AS user_id,
           {MSG_TIME} AS event_time, lat AS lat_msg, lon AS lon_msg,
           CAST(event.message_to AS VARCHAR) AS message_to, event.message AS message_text
    FROM {source}
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  ) WHERE event_time IS NOT NULL
)"""


_HAV = haversine_sql("p.lat_msg", "p.lon_msg", "c.lat", "c.lng")

PLACED_CTE = f"""
placed AS (
  SELECT * EXCLUDE (rk, rid) FROM (
    SELECT p.*, c.id AS city_id, c.city AS city_name, c.timezone, {_HAV} AS distance_km,
           row_number() OVER (PARTITION BY p.rid ORDER BY {_HAV}, c.id IS NULL, c.id, c.idx) AS rk
    FROM (SELECT *, row_number() OVER () AS rid FROM parsed) p, cities c
  ) WHERE rk = 1
)"""

ENRICHED_CTE = """
enriched_d AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY distance_km, city_id IS NULL, city_id,
           user_id, event_time, lat_msg, lon_msg, message_to NULLS FIRST, message_text NULLS FIRST,
           city_name NULLS FIRST, timezone NULLS FIRST) AS r
    FROM placed
  ) WHERE r = 1
),
enriched AS (
  SELECT message_id, user_id, event_time, lat_msg, lon_msg, city_id, city_name, timezone, message_to, message_text
  FROM enriched_d
)"""

LATEST_CTE = """
latest AS (
  SELECT user_id, message_id, event_time, lat_msg, lon_msg, city_id, city_name, timezone FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, message_id DESC NULLS LAST) AS r
    FROM enriched
  ) WHERE r = 1
)"""

REG_CTE = """
regs AS (
  SELECT user_id, message_id, event_time, city_id AS zone_id FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, message_id NULLS FIRST) AS r
    FROM enriched
  ) WHERE r = 1
)"""

BASE = "WITH " + ",".join([CITIES_CTE, _parsed_cte("geo_events"), PLACED_CTE, ENRICHED_CTE, LATEST_CTE, REG_CTE])

ACTIONS_CTE = f"""
reactions AS (
  SELECT * FROM (SELECT event.reaction_from AS user_id, {action_time_sql('event.datetime')} AS event_time
                 FROM geo_events WHERE event_type = 'reaction' AND event.reaction_from IS NOT NULL)
  WHERE event_time IS NOT NULL
),
subs AS (
  SELECT * FROM (SELECT event.subscription_user AS user_id, event.subscription_channel AS channel_id,
                        {action_time_sql('event.datetime')} AS event_time
                 FROM geo_events WHERE event_type = 'subscription' AND event.subscription_user IS NOT NULL)
  WHERE event_time IS NOT NULL
),
located AS (
  SELECT a.user_id, a.event_time, a.event_type, l.city_id AS zone_id
  FROM (SELECT user_id, event_time, 'reaction' AS event_type FROM reactions
        UNION ALL SELECT user_id, event_time, 'subscription' FROM subs) a
  JOIN latest l ON a.user_id = l.user_id
  WHERE l.city_id IS NOT NULL
),
activity AS (
  SELECT user_id, event_time, 'message' AS event_type, city_id AS zone_id FROM enriched
  UNION ALL SELECT user_id, event_time, 'registration', zone_id FROM regs
  UNION ALL SELECT user_id, event_time, event_type, zone_id FROM located
)"""

ZONES = BASE + "," + ACTIONS_CTE

WEEKLY_SELECT = """
  CAST(month(event_time) AS INTEGER) AS month, CAST(weekofyear(event_time) AS INTEGER) AS week, zone_id,
  CAST(count_if(event_type = 'message') AS BIGINT) AS week_message,
  CAST(count_if(event_type = 'reaction') AS BIGINT) AS week_reaction,
  CAST(count_if(event_type = 'subscription') AS BIGINT) AS week_subscription,
  CAST(count_if(event_type = 'registration') AS BIGINT) AS week_user"""

VISITS_CTE = """
visits AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_time, message_id NULLS FIRST) AS BIGINT) AS visit_no,
         city_name, city_id, event_time
  FROM (
    SELECT *, lag(city_name) OVER (PARTITION BY user_id ORDER BY event_time, message_id NULLS FIRST) AS prev
    FROM enriched
  ) WHERE prev IS NULL OR (city_name IS NOT NULL AND city_name <> prev)
)"""


def _stays_cte(consecutive: bool) -> str:
    gap = " OR (prev_day IS NOT NULL AND day - prev_day > 1)" if consecutive else ""
    return f"""
presence AS (
  SELECT user_id, CAST(event_time AS DATE) AS day, city_id, city_name, count(*) AS messages, max(event_time) AS last_time
  FROM enriched GROUP BY ALL
),
runs AS (
  SELECT user_id, day, city_id, city_name, changed,
         CAST(sum(changed) OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS run_id
  FROM (
    SELECT *, CASE WHEN (prev IS NOT NULL AND city_id IS NOT NULL AND prev <> city_id){gap} THEN 1 ELSE 0 END AS changed
    FROM (
      SELECT *, lag(city_id) OVER w AS prev, lag(day) OVER w AS prev_day FROM presence
      WINDOW w AS (PARTITION BY user_id ORDER BY day, last_time, city_id NULLS FIRST, city_name NULLS FIRST)
    )
  )
),
stays AS (
  SELECT user_id, run_id, city_id, city_name, count(*) AS days_count, min(day) AS start_day, max(day) AS end_day
  FROM runs GROUP BY ALL
),
home AS (
  SELECT user_id, city_id AS home_city_id, city_name AS home_city_name, days_count, start_day, end_day FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_day DESC, city_id NULLS LAST, city_name NULLS LAST) AS r
    FROM stays WHERE days_count >= 27
  ) WHERE r = 1
)"""


EDGES_CTE = """
edges AS (
  SELECT DISTINCT event.subscription_user AS user_id, CAST(event.subscription_channel AS VARCHAR) AS channel_id
  FROM geo_events
  WHERE event_type = 'subscription' AND event.subscription_user IS NOT NULL AND event.subscription_channel IS NOT NULL
),
contacts AS (
  SELECT least(a, b) AS user_left, greatest(a, b) AS user_right, count(*) AS messages FROM (
    SELECT CAST(event.message_from AS VARCHAR) AS a, CAST(event.message_to AS VARCHAR) AS b FROM geo_events
    WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
  ) GROUP BY ALL
),
shared AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, a.channel_id
  FROM edges a JOIN edges b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
),
dpairs AS (SELECT user_left, user_right, count(*) AS shared_channels FROM shared GROUP BY ALL),
uncontacted AS (SELECT * FROM dpairs d WHERE NOT EXISTS (
  SELECT 1 FROM contacts c WHERE c.user_left = d.user_left AND c.user_right = d.user_right))"""

SOCIAL = BASE + "," + EDGES_CTE

_ROW = "event_type, lat, lon, event"

ORACLES: dict[str, str] = {}

ORACLES["clean_cities"] = "WITH " + CITIES_CTE + " SELECT id, city, lat, lng, timezone FROM cities"

ORACLES["events_flat"] = """
SELECT event_type, lat, lon, event.datetime AS datetime, event.message_ts AS message_ts, event.message_id AS message_id,
       event.message_from AS message_from, event.message_to AS message_to, event.message AS message,
       event.reaction_from AS reaction_from, event.subscription_user AS subscription_user,
       event.subscription_channel AS subscription_channel
FROM geo_events"""

ORACLES["message_time_parse"] = f"""
SELECT event.datetime AS datetime, event.message_ts AS message_ts, {MSG_TIME} AS event_time,
       CASE WHEN {message_time_sql('event.datetime')} IS NOT NULL THEN 'datetime'
            WHEN {message_time_sql('event.message_ts')} IS NOT NULL THEN 'message_ts' END AS time_source
FROM geo_events WHERE event_type = 'message'"""

ORACLES["action_time_parse"] = f"""
SELECT event_type, event.datetime AS datetime, {action_time_sql('event.datetime')} AS event_time
FROM geo_events WHERE event_type IN ('reaction', 'subscription')"""

ORACLES["parsed_messages"] = "WITH " + _parsed_cte("geo_events") + " SELECT * FROM parsed"
ORACLES["parsed_reactions"] = ZONES + " SELECT * FROM reactions"
ORACLES["parsed_subscription_events"] = ZONES + " SELECT * FROM subs"

ORACLES["enriched_messages"] = BASE + " SELECT * FROM enriched"

ORACLES["message_audit"] = BASE + f"""
SELECT CAST(count(*) AS BIGINT) AS candidate_messages,
       CAST(count_if({MSG_TIME} IS NULL) AS BIGINT) AS untimed_messages,
       (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS enriched_messages
FROM geo_events
WHERE event_type = 'message' AND event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL"""

ENCOUNTERS = BASE + f"""
SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS encounters,
       min(least(a.event_time, b.event_time)) AS first_time, max(greatest(a.event_time, b.event_time)) AS last_time
FROM enriched a JOIN enriched b ON a.user_id < b.user_id
 AND abs(epoch_us(a.event_time) - epoch_us(b.event_time)) <= 3600000000
WHERE {haversine_sql('a.lat_msg', 'a.lon_msg', 'b.lat_msg', 'b.lon_msg')} <= 1.0
GROUP BY ALL"""
ORACLES["encounters"] = ENCOUNTERS

ORACLES["nearest_city"] = BASE + """
SELECT message_id, user_id, event_time, city_id, city_name, timezone, distance_km FROM enriched_d"""

ORACLES["nearest_city_all_rows"] = BASE + """
SELECT message_id, user_id, event_time, lat_msg, lon_msg, city_id, city_name, timezone, distance_km FROM placed"""

ORACLES["message_city_distances"] = BASE + f"""
SELECT p.message_id, p.user_id, p.event_time, p.lat_msg, p.lon_msg, c.id AS city_id, c.city AS city_name,
       {_HAV} AS distance_km
FROM parsed p, cities c"""

ORACLES["latest_location"] = BASE + " SELECT * FROM latest"
ORACLES["registrations"] = BASE + " SELECT * FROM regs"

ORACLES["current_city_local_time"] = BASE + """
SELECT user_id, city_id AS act_city, city_name AS act_city_name, timezone,
       timezone(timezone, timezone('UTC', event_time)) AS local_time
FROM latest"""

ORACLES["message_local_time"] = BASE + """
SELECT message_id, user_id, event_time, city_id, timezone, lt AS local_time, CAST(lt AS DATE) AS local_date,
       CAST(hour(lt) AS INTEGER) AS local_hour
FROM (SELECT *, timezone(timezone, timezone('UTC', event_time)) AS lt FROM enriched)"""

ORACLES["city_assignment_stats"] = BASE + """
SELECT city_id, count(*) AS messages, count(DISTINCT user_id) AS users, avg(distance_km) AS mean_distance_km,
       max(distance_km) AS max_distance_km
FROM enriched_d GROUP BY city_id"""

ORACLES["visits"] = BASE + "," + VISITS_CTE + " SELECT * FROM visits"

ORACLES["travel_history"] = BASE + "," + VISITS_CTE + """
SELECT user_id, count(*) AS travel_count,
       coalesce(list(city_name ORDER BY visit_no) FILTER (WHERE city_name IS NOT NULL), []) AS travel_array
FROM visits GROUP BY user_id"""

ORACLES["city_transitions"] = BASE + "," + VISITS_CTE + """
SELECT a.city_name AS from_city, b.city_name AS to_city, count(*) AS moves, count(DISTINCT a.user_id) AS users
FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.visit_no = a.visit_no + 1
GROUP BY ALL"""

ORACLES["monthly_zone_transitions"] = BASE + "," + VISITS_CTE + """
SELECT CAST(year(b.event_time) AS INTEGER) AS year, CAST(month(b.event_time) AS INTEGER) AS month,
       a.city_id AS from_zone, b.city_id AS to_zone, count(*) AS moves, count(DISTINCT a.user_id) AS users
FROM visits a JOIN visits b ON a.user_id = b.user_id AND b.visit_no = a.visit_no + 1
GROUP BY ALL"""

_STAYS = BASE + "," + _stays_cte(False)

ORACLES["daily_presence"] = _STAYS + " SELECT user_id, day, city_id, city_name, messages FROM presence"
ORACLES["daily_stay_runs"] = _STAYS + " SELECT * FROM runs"
ORACLES["city_stays"] = _STAYS + " SELECT * FROM stays"
ORACLES["long_stays"] = _STAYS + " SELECT * FROM stays WHERE days_count >= 27"
ORACLES["home_city"] = _STAYS + " SELECT * FROM home"
ORACLES["home_city_consecutive"] = BASE + "," + _stays_cte(True) + " SELECT * FROM home"
ORACLES["home_city_population"] = _STAYS + " SELECT home_city_id, count(*) AS users FROM home GROUP BY ALL"

ORACLES["users_away_from_home"] = _STAYS + """
SELECT h.user_id, h.home_city_id, h.home_city_name, l.city_id AS act_city, l.city_name AS act_city_name
FROM home h JOIN latest l ON h.user_id = l.user_id
WHERE h.home_city_id IS DISTINCT FROM l.city_id"""

ORACLES["user_mart"] = _STAYS + "," + VISITS_CTE + """,
travel AS (
  SELECT user_id, count(*) AS travel_count,
         coalesce(list(city_name ORDER BY visit_no) FILTER (WHERE city_name IS NOT NULL), []) AS travel_array
  FROM visits GROUP BY user_id
)
SELECT l.user_id, l.city_id AS act_city, l.city_name AS act_city_name,
       timezone(l.timezone, timezone('UTC', l.event_time)) AS local_time,
       t.travel_count, t.travel_array, h.home_city_id, h.home_city_name
FROM latest l LEFT JOIN travel t ON l.user_id = t.user_id LEFT JOIN home h ON l.user_id = h.user_id"""

ORACLES["user_activity_summary"] = BASE + """,
raw AS (
  SELECT CASE event_type WHEN 'message' THEN CAST(event.message_from AS VARCHAR)
                         WHEN 'reaction' THEN event.reaction_from
                         WHEN 'subscription' THEN event.subscription_user END AS user_id,
         event_type, CASE WHEN event_type = 'subscription' THEN event.subscription_channel END AS channel
  FROM geo_events
),
agg AS (
  SELECT user_id, count_if(event_type = 'message') AS raw_messages, count_if(event_type = 'reaction') AS reactions,
         count_if(event_type = 'subscription') AS subscriptions, count(DISTINCT channel) AS channels
  FROM raw WHERE user_id IS NOT NULL GROUP BY user_id
),
st AS (SELECT user_id, count(*) AS stored_messages, min(event_time) AS f, max(event_time) AS l FROM enriched GROUP BY user_id)
SELECT a.user_id, CAST(a.raw_messages AS BIGINT) AS raw_messages, CAST(a.reactions AS BIGINT) AS reactions,
       CAST(a.subscriptions AS BIGINT) AS subscriptions, a.channels,
       CAST(coalesce(s.stored_messages, 0) AS BIGINT) AS stored_messages, s.f AS first_message_time, s.l AS last_message_time
FROM agg a LEFT JOIN st s ON a.user_id = s.user_id"""

ORACLES["located_actions"] = ZONES + " SELECT * FROM located"
ORACLES["zone_activity"] = ZONES + " SELECT * FROM activity"
ORACLES["zone_weekly"] = ZONES + " SELECT " + WEEKLY_SELECT + " FROM activity GROUP BY ALL"

ORACLES["zone_monthly"] = ZONES + """
SELECT CAST(month(event_time) AS INTEGER) AS month, zone_id,
  CAST(count_if(event_type = 'message') AS BIGINT) AS month_message,
  CAST(count_if(event_type = 'reaction') AS BIGINT) AS month_reaction,
  CAST(count_if(event_type = 'subscription') AS BIGINT) AS month_subscription,
  CAST(count_if(event_type = 'registration') AS BIGINT) AS month_user
FROM activity GROUP BY ALL"""


def _zone_mart_sql(by_year: bool) -> str:
    y = "CAST(year(event_time) AS INTEGER) AS year," if by_year else ""
    yk = "w.year = m.year AND " if by_year else ""
    ysel = "w.year, " if by_year else ""
    return ZONES + f""",
weekly AS (SELECT {y} {WEEKLY_SELECT} FROM activity GROUP BY ALL),
monthly AS (
  SELECT {'year, ' if by_year else ''} month, zone_id, sum(week_message) AS mm, sum(week_reaction) AS mr,
         sum(week_subscription) AS ms, sum(week_user) AS mu
  FROM weekly GROUP BY ALL
)
SELECT {ysel} w.month, w.week, w.zone_id, w.week_message, w.week_reaction, w.week_subscription, w.week_user,
       CAST(m.mm AS BIGINT) AS month_message, CAST(m.mr AS BIGINT) AS month_reaction,
       CAST(m.ms AS BIGINT) AS month_subscription, CAST(m.mu AS BIGINT) AS month_user
FROM weekly w LEFT JOIN monthly m ON {yk} w.month = m.month AND w.zone_id = m.zone_id"""


ORACLES["zone_mart"] = _zone_mart_sql(False)
ORACLES["zone_mart_by_year"] = _zone_mart_sql(True)

ORACLES["zone_local_hour_activity"] = BASE + """
SELECT city_id AS zone_id, CAST(hour(timezone(timezone, timezone('UTC', event_time))) AS INTEGER) AS local_hour,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM enriched GROUP BY ALL"""

ORACLES["city_daily_activity"] = BASE + """
SELECT city_id, CAST(event_time AS DATE) AS day, count(*) AS messages, count(DISTINCT user_id) AS users
FROM enriched GROUP BY ALL"""

ORACLES["zone_current_users"] = BASE + " SELECT city_id AS zone_id, count(*) AS current_users FROM latest GROUP BY ALL"

ORACLES["subscription_edges"] = SOCIAL + " SELECT * FROM edges"

ORACLES["channel_zone_reach"] = SOCIAL + """
SELECT e.channel_id, l.city_id AS zone_id, count(DISTINCT e.user_id) AS subscribers
FROM edges e LEFT JOIN latest l ON e.user_id = l.user_id GROUP BY ALL"""

ORACLES["channel_sizes"] = """
SELECT CAST(event.subscription_channel AS VARCHAR) AS channel_id, count(*) AS subscription_events,
       count(DISTINCT event.subscription_user) AS subscribers,
       CAST(count(DISTINCT event.subscription_user) * (count(DISTINCT event.subscription_user) - 1) / 2 AS BIGINT) AS channel_pairs
FROM geo_events
WHERE event_type = 'subscription' AND event.subscription_user IS NOT NULL AND event.subscription_channel IS NOT NULL
GROUP BY ALL"""

ORACLES["shared_channel_pairs"] = SOCIAL + " SELECT * FROM shared"
ORACLES["distinct_channel_pairs"] = SOCIAL + " SELECT * FROM dpairs"
ORACLES["contact_pairs"] = SOCIAL + " SELECT * FROM contacts"
ORACLES["uncontacted_channel_pairs"] = SOCIAL + " SELECT * FROM uncontacted"

ORACLES["located_channel_pairs"] = SOCIAL + f"""
SELECT u.user_left, u.user_right, a.lat_msg AS left_lat, a.lon_msg AS left_lon, a.city_id AS left_zone,
       b.lat_msg AS right_lat, b.lon_msg AS right_lon, b.city_id AS right_zone,
       {haversine_sql('a.lat_msg', 'a.lon_msg', 'b.lat_msg', 'b.lon_msg')} AS distance_km
FROM uncontacted u JOIN latest a ON u.user_left = a.user_id JOIN latest b ON u.user_right = b.user_id"""

_NEAR = haversine_sql("a.lat_msg", "a.lon_msg", "b.lat_msg", "b.lon_msg")

ORACLES["nearby_pairs"] = BASE + f"""
SELECT a.user_id AS user_left, b.user_id AS user_right, {_NEAR} AS distance_km, a.city_id AS zone_id
FROM latest a JOIN latest b ON a.user_id < b.user_id
WHERE {_NEAR} <= 1.0"""

_RECS = SOCIAL + f""",
recs AS (
  SELECT u.user_left, u.user_right FROM uncontacted u
  JOIN latest a ON u.user_left = a.user_id JOIN latest b ON u.user_right = b.user_id
  WHERE {_NEAR} <= 1.0
)"""

ORACLES["recommendations_per_user"] = _RECS + """
SELECT user_id, count(*) AS recommendations FROM (
  SELECT user_left AS user_id FROM recs UNION ALL SELECT user_right FROM recs
) GROUP BY ALL"""

CHANNEL_RECOMMENDATIONS = SOCIAL + """,
sizes AS (SELECT channel_id, count(*) AS n FROM edges GROUP BY ALL),
alike AS (
  SELECT a.channel_id, b.channel_id AS other_id, count(*) / sqrt(any_value(m.n) * any_value(n.n)) AS similarity
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.channel_id <> b.channel_id
  JOIN sizes m ON m.channel_id = a.channel_id JOIN sizes n ON n.channel_id = b.channel_id
  GROUP BY ALL
),
scores AS (
  SELECT e.user_id, s.other_id AS channel_id, sum(s.similarity) AS score
  FROM edges e JOIN alike s ON e.channel_id = s.channel_id
  WHERE NOT EXISTS (SELECT 1 FROM edges o WHERE o.user_id = e.user_id AND o.channel_id = s.other_id)
  GROUP BY ALL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, channel_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, channel_id) AS rank FROM scores
) WHERE rank <= 10"""
ORACLES["channel_recommendations"] = CHANNEL_RECOMMENDATIONS

ORACLES["contact_distances"] = SOCIAL + f"""
SELECT c.user_left, c.user_right, {_NEAR} AS distance_km, coalesce(a.city_id = b.city_id, false) AS same_city
FROM contacts c JOIN latest a ON c.user_left = a.user_id JOIN latest b ON c.user_right = b.user_id
WHERE c.user_left <> c.user_right"""

ORACLES["contact_components"] = SOCIAL + """,
links AS (
  SELECT user_left AS a, user_right AS b FROM contacts WHERE user_left <> user_right
  UNION SELECT user_right, user_left FROM contacts WHERE user_left <> user_right
),
nodes AS (SELECT user_left AS n FROM contacts UNION SELECT user_right FROM contacts),
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION SELECT reach.n, links.b FROM reach JOIN links ON reach.r = links.a
),
comp AS (SELECT n AS user_id, min(r) AS component_id FROM reach GROUP BY n)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

ORACLES["co_subscription_components"] = SOCIAL + """,
links AS (
  SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM edges a JOIN edges b ON a.channel_id = b.channel_id
),
nodes AS (SELECT DISTINCT user_id AS n FROM edges),
reach(n, r) AS (
  SELECT n, n FROM nodes
  UNION SELECT reach.n, links.b FROM reach JOIN links ON reach.r = links.a
),
comp AS (SELECT n AS user_id, min(r) AS component_id FROM reach GROUP BY n)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp"""

ORACLES["event_quality_report"] = f"""
SELECT event_type, sum(n) AS row_count, sum(CASE WHEN event IS NULL THEN n ELSE 0 END) AS null_payload,
       sum(CASE WHEN lat IS NULL OR lon IS NULL THEN n ELSE 0 END) AS missing_position,
       sum(CASE WHEN (CASE WHEN event_type = 'message' THEN {MSG_TIME} ELSE {action_time_sql('event.datetime')} END) IS NULL
                THEN n ELSE 0 END) AS untimed,
       sum(n) - count(*) AS exact_repeats
FROM (SELECT {_ROW}, count(*) AS n FROM geo_events GROUP BY ALL) GROUP BY event_type"""

ORACLES["duplicate_message_ids"] = f"""
SELECT event.message_id AS message_id, sum(n) AS occurrences, count(*) AS distinct_rows
FROM (SELECT {_ROW}, count(*) AS n FROM geo_events WHERE event_type = 'message' AND event.message_id IS NOT NULL GROUP BY ALL)
GROUP BY 1 HAVING sum(n) >= 2"""

ORACLES["late_delivery_profile"] = """
SELECT CASE WHEN EXISTS (SELECT 1 FROM geo_events g WHERE g.event_type IS NOT DISTINCT FROM l.event_type
                          AND g.lat IS NOT DISTINCT FROM l.lat AND g.lon IS NOT DISTINCT FROM l.lon
                          AND g.event IS NOT DISTINCT FROM l.event) THEN 'repeat'
            WHEN l.event_type = 'message' AND l.event.message_id IS NOT NULL AND EXISTS (
                 SELECT 1 FROM geo_events g WHERE g.event_type = 'message' AND g.event.message_id = l.event.message_id)
            THEN 'known_id' ELSE 'new' END AS delivery_class,
       l.event_type, count(*) AS rows
FROM late_events l GROUP BY ALL"""

ORACLES["deduplicated_events"] = f"SELECT DISTINCT {_ROW} FROM (SELECT * FROM geo_events UNION ALL SELECT * FROM late_events)"

ORACLES["raw_events_partitioned"] = f"""
SELECT {_ROW}, CAST({action_time_sql('event.datetime')} AS DATE) AS event_date FROM geo_events"""

ORACLES["enriched_messages_incremental"] = (
    "WITH "
    + ",".join(
        [
            CITIES_CTE,
            _parsed_cte("(SELECT * FROM geo_events UNION ALL SELECT * FROM late_events)"),
            PLACED_CTE,
            ENRICHED_CTE,
        ]
    )
    + " SELECT * FROM enriched"
)

_REJ_REASON = f"""CASE WHEN event.message_from IS NULL THEN 'no_sender'
     WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
     WHEN {MSG_TIME} IS NULL THEN 'no_time' END"""

ORACLES["rejected_messages"] = f"""
WITH {CITIES_CTE},
raw AS (
  SELECT event.message_id AS message_id, event.message_from AS message_from, event.message_to AS message_to,
         event.datetime AS datetime, event.message_ts AS message_ts, lat, lon, event.message AS message,
         {_REJ_REASON} AS reason, {MSG_TIME} AS event_time
  FROM geo_events WHERE event_type = 'message'
),
placed AS (
  SELECT * EXCLUDE (rk, rid) FROM (
    SELECT p.*, c.id AS city_id, c.city AS city_name, c.timezone, {haversine_sql('p.lat', 'p.lon', 'c.lat', 'c.lng')} AS d,
           row_number() OVER (PARTITION BY p.rid ORDER BY {haversine_sql('p.lat', 'p.lon', 'c.lat', 'c.lng')}, c.id IS NULL, c.id, c.idx) AS rk
    FROM (SELECT *, row_number() OVER () AS rid FROM raw WHERE reason IS NULL) p, cities c
  ) WHERE rk = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY d, city_id IS NULL, city_id,
            CAST(message_from AS VARCHAR), event_time, lat, lon, CAST(message_to AS VARCHAR) NULLS FIRST,
            message NULLS FIRST, city_name NULLS FIRST, timezone NULLS FIRST, datetime NULLS FIRST, message_ts NULLS FIRST) AS r
  FROM placed
)
SELECT message_id, message_from, message_to, datetime, message_ts, lat, lon, message, reason FROM raw WHERE reason IS NOT NULL
UNION ALL
SELECT message_id, message_from, message_to, datetime, message_ts, lat, lon, message,
       CASE WHEN (SELECT count(*) FROM cities) = 0 THEN 'no_city' ELSE 'duplicate_id' END
FROM raw WHERE reason IS NULL AND ((SELECT count(*) FROM cities) = 0)
UNION ALL
SELECT message_id, message_from, message_to, datetime, message_ts, lat, lon, message, 'duplicate_id'
FROM ranked WHERE r > 1"""

_DAILY = _STAYS + "," + VISITS_CTE + "," + ACTIONS_CTE + "," + EDGES_CTE + f""",
recs AS (
  SELECT u.user_left, u.user_right FROM uncontacted u
  JOIN latest a ON u.user_left = a.user_id JOIN latest b ON u.user_right = b.user_id
  WHERE {_NEAR} <= 1.0
)"""

ORACLES["daily_mart_refresh"] = _DAILY + """
SELECT 'enriched_messages' AS table_name, (SELECT count(*) FROM enriched) AS row_count
UNION ALL SELECT 'user_mart', (SELECT count(*) FROM latest)
UNION ALL SELECT 'zone_mart', (SELECT count(*) FROM (SELECT DISTINCT month(event_time), weekofyear(event_time), zone_id FROM activity))
UNION ALL SELECT 'friend_recommendations', (SELECT count(*) FROM recs)"""

for _name in ("contact_components", "co_subscription_components"):
    ORACLES[_name] = "WITH RECURSIVE " + ORACLES[_name][len("WITH "):]


TILES = BASE + """
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(greatest(least(floor(x * pow(2, zoom)), pow(2, zoom) - 1), 0) AS INTEGER) AS tile_x,
       CAST(greatest(least(floor(y * pow(2, zoom)), pow(2, zoom) - 1), 0) AS INTEGER) AS tile_y,
       count(*) AS messages, count(DISTINCT user_id) AS users
FROM (
  SELECT user_id, (lon_msg + 180) / 360 AS x,
         (1 - asinh(tan(radians(greatest(least(lat_msg, 85.05112878), -85.05112878)))) / pi()) / 2 AS y
  FROM enriched
), range(15) AS zooms(zoom)
GROUP BY ALL"""
ORACLES["activity_map_tiles"] = TILES

IMPLAUSIBLE_MOVES = BASE + f"""
SELECT user_id, message_id, previous_message_id, event_time, distance_km, speed_kmh FROM (
  SELECT *, CASE WHEN event_time > t THEN distance_km / ((epoch_us(event_time) - epoch_us(t)) / 3.6e9) END AS speed_kmh FROM (
    SELECT *, {haversine_sql('la', 'lo', 'lat_msg', 'lon_msg')} AS distance_km FROM (
      SELECT *, lag(message_id) OVER w AS previous_message_id, lag(event_time) OVER w AS t, lag(lat_msg) OVER w AS la, lag(lon_msg) OVER w AS lo
      FROM enriched WINDOW w AS (PARTITION BY user_id ORDER BY event_time, message_id NULLS FIRST)
    ) WHERE t IS NOT NULL
  )
) WHERE distance_km > 100 AND (speed_kmh IS NULL OR speed_kmh > 1000)"""
ORACLES["implausible_moves"] = IMPLAUSIBLE_MOVES

RETENTION = BASE + """,
cohorts AS (SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS cohort_month, zone_id FROM regs),
active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', event_time) AS DATE) AS active_month FROM enriched),
sizes AS (SELECT cohort_month, zone_id, count(*) AS cohort_users FROM cohorts GROUP BY ALL)
SELECT c.cohort_month, c.zone_id, CAST(date_diff('month', c.cohort_month, a.active_month) AS INTEGER) AS months_since,
       count(*) AS active_users, any_value(s.cohort_users) AS cohort_users
FROM cohorts c JOIN active a ON c.user_id = a.user_id
JOIN sizes s ON s.cohort_month = c.cohort_month AND s.zone_id IS NOT DISTINCT FROM c.zone_id
GROUP BY ALL"""
ORACLES["registration_retention"] = RETENTION

LATE_EVENT_LAG = f"""
WITH lags AS (
  SELECT delivery, event_type, CAST(floor((received_ms * 1000 - epoch_us(CASE WHEN event_type = 'message'
           THEN coalesce({message_time_sql('datetime')}, {message_time_sql('message_ts')})
           ELSE {action_time_sql('datetime')} END)) / 1000000) AS BIGINT) AS lag
  FROM event_receipts
)
SELECT delivery, event_type, count(*) AS receipts, count(*) - count(lag) AS untimed, quantile_disc(lag, 0.5) AS p50_seconds,
       quantile_disc(lag, 0.9) AS p90_seconds, quantile_disc(lag, 0.99) AS p99_seconds, max(lag) AS max_seconds
FROM lags GROUP BY ALL"""
ORACLES["late_event_lag"] = LATE_EVENT_LAG

_TIME = f"CASE WHEN event_type = 'message' THEN {MSG_TIME} ELSE {action_time_sql('event.datetime')} END"
RECOMMENDATION_OUTCOMES = f"""
WITH every AS (SELECT *, {_TIME} AS t FROM geo_events),
geo_events AS (SELECT event_type, lat, lon, event FROM every WHERE t < TIMESTAMP '2022-10-01'),
""" + _RECS.removeprefix("WITH ") + """
SELECT r.user_left, r.user_right, l.city_id AS zone_id, (
  SELECT min(t) FROM every e WHERE e.event_type = 'message' AND e.t >= TIMESTAMP '2022-10-01'
   AND least(CAST(event.message_from AS VARCHAR), CAST(event.message_to AS VARCHAR)) = r.user_left
   AND greatest(CAST(event.message_from AS VARCHAR), CAST(event.message_to AS VARCHAR)) = r.user_right
   AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
) AS first_contact
FROM recs r JOIN latest l ON l.user_id = r.user_left"""
ORACLES["recommendation_outcomes"] = RECOMMENDATION_OUTCOMES

CHAT_SESSIONS = f"""
WITH sent AS (
  SELECT CAST(event.message_from AS VARCHAR) AS a, CAST(event.message_to AS VARCHAR) AS b, {MSG_TIME} AS t
  FROM (SELECT DISTINCT event_type, lat, lon, event FROM geo_events)
  WHERE event_type = 'message' AND event.message_from <> event.message_to
),
placed AS (SELECT least(a, b) AS user_left, greatest(a, b) AS user_right, a AS sender, t FROM sent WHERE t IS NOT NULL),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_left, user_right ORDER BY t) AS session FROM (
    SELECT *, CASE WHEN t > lag(t) OVER (PARTITION BY user_left, user_right ORDER BY t) + INTERVAL 24 HOUR THEN 1 ELSE 0 END AS new FROM placed
  )
),
sessions AS (
  SELECT user_left, user_right, session, min(t) AS start_time, max(t) AS end_time, count(*) AS messages, min(first).sender AS started_by
  FROM (SELECT *, {{'t': t, 'sender': sender}} AS first FROM numbered) GROUP BY ALL
)
SELECT user_left, user_right, start_time, end_time, messages, started_by,
       (SELECT min(t) FROM numbered n WHERE n.user_left = s.user_left AND n.user_right = s.user_right AND n.session = s.session
        AND n.sender <> s.started_by) AS first_reply_time
FROM sessions s"""
ORACLES["chat_sessions"] = CHAT_SESSIONS

CHANNEL_SPREAD = ZONES + """,
joined AS (SELECT user_id, channel_id, min(event_time) AS t FROM subs WHERE channel_id IS NOT NULL GROUP BY ALL),
joined_at AS (
  SELECT j.channel_id, j.t, e.city_id, row_number() OVER (
    PARTITION BY j.user_id, j.channel_id ORDER BY e.event_time DESC NULLS LAST, e.message_id DESC NULLS LAST) AS r
  FROM joined j LEFT JOIN enriched e ON e.user_id = j.user_id AND e.event_time <= j.t
)
SELECT CAST(channel_id AS VARCHAR) AS channel_id, city_id AS zone_id, min(t) AS first_time, count(*) AS subscribers
FROM joined_at WHERE r = 1 GROUP BY ALL"""
ORACLES["channel_spread"] = CHANNEL_SPREAD

ZONE_KEYWORDS = BASE + r""",
written AS (
  SELECT DISTINCT CAST(date_trunc('month', event_time) AS DATE) AS month, city_id AS zone_id, user_id,
         unnest(regexp_extract_all(lower(message_text), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS word
  FROM enriched
),
users AS (SELECT month, zone_id, word, count(*) AS a FROM written GROUP BY ALL),
writers AS (SELECT month, zone_id, count(DISTINCT user_id) AS c FROM written GROUP BY ALL),
counts AS (
  SELECT u.*, w.c, sum(u.a) OVER (PARTITION BY u.month, u.word) - u.a AS b, w.every - w.c AS d
  FROM users u JOIN (SELECT *, sum(c) OVER (PARTITION BY month) AS every FROM writers) w
    ON w.month = u.month AND w.zone_id IS NOT DISTINCT FROM u.zone_id
),
scores AS (
  SELECT *, 2 * (a * ln(a * (c + d) / (c * (a + b))) + CASE WHEN b > 0 THEN b * ln(b * (c + d) / (d * (a + b))) ELSE 0 END) AS score
  FROM counts WHERE a * d > b * c
)
SELECT month, zone_id, CAST(rank AS INTEGER) AS rank, word, a AS users, score FROM (
  SELECT *, row_number() OVER (PARTITION BY month, zone_id ORDER BY round(score, 8) DESC, word) AS rank FROM scores
) WHERE rank <= 10"""
ORACLES["zone_keywords"] = ZONE_KEYWORDS
