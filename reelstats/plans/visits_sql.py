"""DuckDB reference SQL for the batch queries over the request log."""

from reelstats.plans.fragments_sql import VISITS

VISIT_NUMBERS = f"""
    SELECT *, CASE WHEN client_id IS NOT NULL
                   THEN row_number() OVER (PARTITION BY client_id ORDER BY visits)
              END AS client_visits
    FROM (
        SELECT row_number() OVER (ORDER BY requested_at, request_id) AS visits,
               request_id, requested_at, client_id
        FROM {VISITS})"""

ROUTE_HEALTH = """
    SELECT requested_at::DATE AS request_day,
           CASE WHEN url_path IN ('/', '/api/count', '/api/health', '/api/ping') THEN url_path
                ELSE 'other' END AS route,
           count(*) AS requests,
           count(*) FILTER (http_status // 100 = 4) AS client_errors,
           count(*) FILTER (http_status // 100 = 5) AS server_errors,
           avg((http_status // 100 = 5)::INTEGER) AS server_error_share
    FROM (SELECT DISTINCT * FROM web_requests) GROUP BY ALL"""

VISIT_DELAYS = f"""
    SELECT requested_at::DATE AS visit_day, count(*) AS visits,
           count(*) FILTER (received_at - requested_at > INTERVAL 1 MINUTE) AS late_over_minute,
           count(*) FILTER (received_at - requested_at > INTERVAL 1 HOUR) AS late_over_hour,
           count(*) FILTER (received_at - requested_at > INTERVAL 1 DAY) AS late_over_day,
           max(received_at) AS complete_at
    FROM {VISITS} GROUP BY visit_day"""

VISITOR_RETENTION = f"""
    WITH visits AS (
        SELECT client_id, date_trunc('week', requested_at)::DATE AS week
        FROM {VISITS} WHERE client_id IS NOT NULL),
    clients AS (
        SELECT client_id, min(week) AS cohort_week,
               count(*) OVER (PARTITION BY min(week)) AS cohort_size
        FROM visits GROUP BY client_id)
    SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_size,
           count(DISTINCT client_id) AS active_clients, active_clients / cohort_size AS retention
    FROM visits JOIN clients USING (client_id) GROUP BY cohort_week, week, cohort_size"""
