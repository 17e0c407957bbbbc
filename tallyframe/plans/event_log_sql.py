"""Reference SQL (DuckDB dialect) for the event-log queries.

Over a view ``event_lines``, each constant states what the matching query in
``plans.event_log`` returns: a line counts when it is a JSON object; a field
is NULL when absent, null or of another JSON type.
"""

from __future__ import annotations


def _string(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'VARCHAR' THEN j->>'{path}' END"


def _integer(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'{path}' AS BIGINT) END"


EVENTS_CTE = f"""
WITH parsed AS (
  SELECT log_path, line_no, landed_ts, value,
         CASE WHEN json_valid(value) AND json_type(json(value)) = 'OBJECT' THEN json(value) END AS j
  FROM event_lines
),
all_lines AS (
  SELECT log_path, line_no, landed_ts, value, j IS NOT NULL AS is_object,
         {_string('$.Event')} AS event,
         {_string('$."App ID"')} AS app_id,
         {_string('$."App Name"')} AS app_name,
         {_integer('$."Stage ID"')} AS stage_id,
         {_integer('$."Task Info"."Task ID"')} AS task_id,
         {_integer('$."Task Info"."Launch Time"')} AS launch_ms,
         {_integer('$."Task Info"."Finish Time"')} AS finish_ms,
         {_integer('$."Task Metrics"."Executor Run Time"')} AS run_ms
  FROM parsed
),
ev AS (SELECT * FROM all_lines WHERE is_object)
"""

READ_EVENT_LOG_SQL = EVENTS_CTE + """
SELECT log_path, line_no, event, app_id, app_name, stage_id, task_id, launch_ms, finish_ms, run_ms,
       CASE WHEN NOT is_object THEN value END AS corrupt_record
FROM all_lines
"""

EVENT_LINE_QUARANTINE_SQL = EVENTS_CTE + """
SELECT log_path, line_no, value, CASE WHEN NOT is_object THEN 'malformed' ELSE 'no_event' END AS reason
FROM all_lines WHERE NOT is_object OR event IS NULL
"""

SELECT_EVENTS_SQL = EVENTS_CTE + """
SELECT 'apps' AS selection, log_path, line_no FROM ev WHERE app_id IS NOT NULL AND app_name IS NOT NULL
UNION ALL SELECT 'tasks', log_path, line_no FROM ev WHERE task_id IS NOT NULL
UNION ALL SELECT 'timed', log_path, line_no FROM ev WHERE run_ms IS NOT NULL
UNION ALL SELECT 'timed_tasks', log_path, line_no FROM ev WHERE launch_ms IS NOT NULL AND run_ms IS NOT NULL
"""

APP_COUNT_SQL = EVENTS_CTE + """
SELECT count(*) AS app_count FROM (
  SELECT DISTINCT app_id, app_name FROM ev WHERE app_id IS NOT NULL AND app_name IS NOT NULL)
"""

EVENT_TYPE_COUNT_SQL = EVENTS_CTE + "SELECT count(DISTINCT event) AS event_type_count FROM ev"

EVENT_TYPE_COUNTS_SQL = EVENTS_CTE + """
SELECT event, count(*) AS lines FROM ev WHERE event IS NOT NULL GROUP BY event
"""

_STATUS = """
SELECT stage_id, task_id, launch_ms,
       max(CASE WHEN finish_ms = 0 THEN 0 ELSE 1 END) AS closed
FROM ev WHERE stage_id IS NOT NULL AND task_id IS NOT NULL AND launch_ms IS NOT NULL
GROUP BY stage_id, task_id, launch_ms
"""

OPEN_TASKS_SQL = EVENTS_CTE + f"SELECT stage_id, task_id, launch_ms FROM ({_STATUS}) WHERE closed = 0"

OPEN_TASK_COUNT_SQL = EVENTS_CTE + f"SELECT count(*) AS open_task_count FROM ({_STATUS}) WHERE closed = 0"

_APP = r"""
CASE WHEN regexp_matches(log_path, '/eventlog_v2_[^/]*/events_[0-9]+_[^/]*$')
     THEN regexp_extract(regexp_replace(log_path, '\.inprogress$', ''), '/events_[0-9]+_([^/]*)$', 1)
     ELSE regexp_replace(regexp_extract(log_path, '([^/]*)$', 1), '\.inprogress$', '') END
"""

OPEN_TASKS_BY_LOG_SQL = EVENTS_CTE + f"""
SELECT app, stage_id, task_id, launch_ms FROM (
  SELECT {_APP} AS app, stage_id, task_id, launch_ms,
         max(CASE WHEN finish_ms = 0 THEN 0 ELSE 1 END) AS closed
  FROM ev WHERE stage_id IS NOT NULL AND task_id IS NOT NULL AND launch_ms IS NOT NULL
  GROUP BY ALL
) WHERE closed = 0
"""

OPEN_TASKS_ARRIVAL_ORDER_SQL = EVENTS_CTE + """
SELECT stage_id, task_id, launch_ms FROM (
  SELECT stage_id, task_id, launch_ms,
         arg_max(coalesce(finish_ms = 0, false), (landed_ts, log_path, line_no)) AS opens
  FROM ev WHERE task_id IS NOT NULL GROUP BY stage_id, task_id, launch_ms
) WHERE opens
"""

MEAN_RUN_TIME_SQL = EVENTS_CTE + """
SELECT CAST(coalesce(sum(run_ms), 0) AS BIGINT) AS run_ms_sum, count(run_ms) AS run_ms_count,
       CASE WHEN count(run_ms) > 0 THEN sum(run_ms) / count(run_ms) ELSE 0.0 END AS mean_run_ms
FROM ev
"""

RUN_TIME_BY_LOG_SQL = EVENTS_CTE + f"""
SELECT {_APP} AS app, CAST(coalesce(sum(run_ms), 0) AS BIGINT) AS run_ms_sum, count(run_ms) AS run_ms_count,
       CASE WHEN count(run_ms) > 0 THEN sum(run_ms) / count(run_ms) ELSE 0.0 END AS mean_run_ms
FROM all_lines GROUP BY 1
"""

ABOVE_MEAN_TASKS_SQL = EVENTS_CTE + """
SELECT DISTINCT stage_id, task_id, launch_ms, run_ms FROM ev
WHERE launch_ms IS NOT NULL AND run_ms IS NOT NULL
  AND run_ms > (SELECT coalesce(avg(run_ms), 0.0) FROM ev)
"""

RETAINED_SLOW_TASKS_SQL = EVENTS_CTE + """
, batched AS (
  SELECT ev.*, b.batch_id FROM ev JOIN (
    SELECT landed_ts, dense_rank() OVER (ORDER BY landed_ts) - 1 AS batch_id
    FROM (SELECT DISTINCT landed_ts FROM event_lines)) b USING (landed_ts)
),
per_batch AS (
  SELECT batch_id, coalesce(sum(run_ms), 0) AS s, count(run_ms) AS c FROM batched GROUP BY batch_id
),
means AS (
  SELECT batch_id,
         CASE WHEN sum(c) OVER w > 0 THEN sum(s) OVER w / sum(c) OVER w ELSE 0.0 END AS mean
  FROM per_batch WINDOW w AS (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
bounds AS (
  SELECT batch_id, mean,
         max(mean) OVER (ORDER BY batch_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later_max
  FROM means
)
SELECT DISTINCT t.stage_id, t.task_id, t.launch_ms, t.run_ms
FROM batched t JOIN bounds m USING (batch_id)
WHERE t.launch_ms IS NOT NULL AND t.run_ms IS NOT NULL AND t.run_ms > m.mean AND t.run_ms >= m.later_max
"""

HISTORY_SQL = f"""
WITH parsed AS (
  SELECT {_APP} AS app, CASE WHEN json_valid(value) AND json_type(json(value)) = 'OBJECT' THEN json(value) END AS j
  FROM event_lines
),
ev AS (
  SELECT app, {_string('$.Event')} AS event, {_string('$."App Name"')} AS name, {_integer('$.Timestamp')} AS happened,
         {_string('$."Executor ID"')} AS executor, {_integer('$."Stage ID"')} AS stage, {_integer('$."Task Info"."Task ID"')} AS task
  FROM parsed WHERE j IS NOT NULL
)
SELECT app, min(name) FILTER (WHERE event = 'SparkListenerApplicationStart') AS app_name,
       min(happened) FILTER (WHERE event = 'SparkListenerApplicationStart') AS start_ms,
       max(happened) FILTER (WHERE event = 'SparkListenerApplicationEnd') AS end_ms,
       count(DISTINCT executor) FILTER (WHERE event = 'SparkListenerExecutorAdded') AS executors,
       count(DISTINCT stage) FILTER (WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')) AS stages,
       count(DISTINCT task) FILTER (WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')) AS tasks
FROM ev GROUP BY app
"""

STAGE_SKEW_SQL = EVENTS_CTE + f"""
, timed AS (
  SELECT DISTINCT {_APP} AS app, stage_id, task_id, launch_ms, run_ms FROM ev
  WHERE stage_id IS NOT NULL AND task_id IS NOT NULL AND launch_ms IS NOT NULL AND run_ms IS NOT NULL
)
SELECT app, stage_id, count(*) AS tasks, median(run_ms) AS median_run_ms, max(run_ms) AS max_run_ms,
       CASE WHEN median(run_ms) <> 0 THEN max(run_ms) / median(run_ms) END AS skew
FROM timed GROUP BY app, stage_id
"""

_RUNS_CTE = EVENTS_CTE + f"""
, runs AS (
  SELECT DISTINCT {_APP} AS app, stage_id, task_id, launch_ms, finish_ms FROM ev WHERE finish_ms > launch_ms
)
"""

CLUSTER_LOAD_HOURLY_SQL = _RUNS_CTE + """
, tasks AS (SELECT * FROM runs WHERE stage_id IS NOT NULL AND task_id IS NOT NULL),
parts AS (
  SELECT h AS hour_start_ms, greatest(launch_ms, h) AS begins, least(finish_ms, h + 3600000) AS ends
  FROM tasks, unnest(range(launch_ms - launch_ms % 3600000, finish_ms, 3600000)) AS hours(h)
),
points AS (
  SELECT p.hour_start_ms, p.begins, count(*) AS running
  FROM (SELECT DISTINCT hour_start_ms, begins FROM parts) p
  JOIN parts q ON q.hour_start_ms = p.hour_start_ms AND q.begins <= p.begins AND q.ends > p.begins GROUP BY ALL
)
SELECT hour_start_ms, CAST(sum(ends - begins) AS BIGINT) AS task_ms,
       (SELECT max(running) FROM points WHERE points.hour_start_ms = parts.hour_start_ms) AS peak_tasks
FROM parts GROUP BY hour_start_ms
"""

APPLICATION_IDLE_TIME_SQL = _RUNS_CTE + """
SELECT DISTINCT r.app, r.finish_ms AS idle_from_ms, (SELECT min(n.launch_ms) FROM runs n WHERE n.app = r.app AND n.launch_ms >= r.finish_ms) AS idle_until_ms
FROM runs r
WHERE NOT EXISTS (SELECT 1 FROM runs o WHERE o.app = r.app AND o.launch_ms <= r.finish_ms AND o.finish_ms > r.finish_ms)
  AND EXISTS (SELECT 1 FROM runs n WHERE n.app = r.app AND n.launch_ms > r.finish_ms)
"""

_NAME = "regexp_replace(split_part(log_path, '/', -1), '\\.inprogress$', '')"

MERGED_LOGS_SQL = f"""
WITH files AS (SELECT {_APP} AS app, {_NAME} AS name, log_path, count(*) AS n FROM event_lines GROUP BY ALL),
kept AS (
  SELECT * FROM files
  QUALIFY row_number() OVER (PARTITION BY app, name ORDER BY log_path LIKE '%.inprogress', n DESC, log_path) = 1
)
SELECT app, row_number() OVER (
         PARTITION BY app
         ORDER BY CASE WHEN name <> app THEN TRY_CAST(regexp_extract(name, '^events_([0-9]+)_', 1) AS HUGEINT) END NULLS FIRST, name, line_no
       ) AS position, value
FROM event_lines JOIN kept USING (log_path)
"""

RUN_REGRESSIONS_SQL = f"""
WITH runs AS (
  SELECT app, app_name, start_ms, end_ms - start_ms AS duration_ms FROM ({HISTORY_SQL}) WHERE app_name IS NOT NULL AND end_ms >= start_ms
),
compared AS (
  SELECT r.*, count(e.app) AS earlier_runs, median(e.duration_ms) AS usual_ms
  FROM runs r LEFT JOIN runs e ON e.app_name = r.app_name AND e.start_ms < r.start_ms GROUP BY ALL
)
SELECT *, CASE WHEN usual_ms <> 0 THEN duration_ms / usual_ms END AS slowdown FROM compared
"""

_MORE_CTE = f"""
WITH parsed AS (
  SELECT {_APP} AS app, CASE WHEN json_valid(value) AND json_type(json(value)) = 'OBJECT' THEN json(value) END AS j
  FROM event_lines
),
ev AS (
  SELECT app, {_string('$.Event')} AS event, {_integer('$.Timestamp')} AS happened, {_string('$."Executor ID"')} AS executor,
         {_integer('$."Executor Info"."Total Cores"')} AS cores, {_integer('$."Stage ID"')} AS stage_id,
         {_integer('$."Task Info"."Task ID"')} AS task_id, {_integer('$."Task Info"."Launch Time"')} AS launch_ms,
         {_integer('$."Task Info"."Finish Time"')} AS finish_ms, {_string('$."Task Info".Host')} AS host,
         {_integer('$."Task Metrics"."Executor Run Time"')} AS run_ms
  FROM parsed WHERE j IS NOT NULL
)
"""

SLOW_HOSTS_SQL = _MORE_CTE + """
, timed AS (
  SELECT DISTINCT app, stage_id, task_id, launch_ms, host, run_ms FROM ev
  WHERE (stage_id + task_id + launch_ms + run_ms) IS NOT NULL AND host IS NOT NULL
),
stages AS (SELECT app, stage_id, median(run_ms) AS usual FROM timed GROUP BY ALL HAVING count(DISTINCT host) > 1 AND median(run_ms) > 0)
SELECT host, count(*) AS tasks, median(run_ms / usual) AS slowness FROM timed JOIN stages USING (app, stage_id) GROUP BY host
"""

APPLICATION_CORE_USE_SQL = _MORE_CTE + """
, ends AS (SELECT app, greatest(max(happened), max(finish_ms)) AS app_end FROM ev GROUP BY app),
removed AS (SELECT app, executor, max(happened) AS removed FROM ev WHERE event = 'SparkListenerExecutorRemoved' GROUP BY ALL),
held AS (
  SELECT app, executor, max(cores) AS cores, min(happened) AS begins FROM ev
  WHERE event = 'SparkListenerExecutorAdded' AND executor IS NOT NULL GROUP BY ALL
),
reserved AS (
  SELECT app, CAST(sum(greatest(coalesce(cores, 0), 0) * greatest(coalesce(coalesce(removed, app_end) - begins, 0), 0)) AS BIGINT) AS core_ms
  FROM held JOIN ends USING (app) LEFT JOIN removed USING (app, executor) GROUP BY app
),
used AS (
  SELECT app, CAST(sum(finish_ms - launch_ms) AS BIGINT) AS task_ms FROM (
    SELECT DISTINCT app, stage_id, task_id, launch_ms, finish_ms FROM ev WHERE finish_ms > launch_ms AND (stage_id + task_id) IS NOT NULL
  ) GROUP BY app
)
SELECT app, core_ms, coalesce(task_ms, 0) AS task_ms, CASE WHEN core_ms <> 0 THEN coalesce(task_ms, 0) / core_ms END AS used_share
FROM reserved LEFT JOIN used USING (app)
"""
