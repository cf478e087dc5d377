"""Shared pieces of the reference SQL that states, in plain DuckDB SQL over
the raw tables, what several jobs must return. Tests run each job and its
SQL on the same tables and compare the results."""

# Price tables reduced to one row per key (highest price if a key repeats).
PRICE_IP = ("(SELECT machine_type, max(price_per_hour_usd) AS price_per_hour_usd, max(vcpu) AS vcpu "
            "FROM instance_pricing GROUP BY machine_type)")
PRICE_DP = "(SELECT disk_type, max(price_per_gib_month) AS price_per_gib_month FROM disk_pricing GROUP BY disk_type)"

INSTANCE_COLS = ("project_id, instance_id, name, status, machine_type, zone, creation_timestamp, "
                 "last_start_timestamp, last_stop_timestamp, internal_ip, usage_label, function_label, "
                 "ingested_at")
DISK_COLS = ("project_id, disk_id, name, size_gb, type, zone, attached_instance, creation_timestamp, "
             "usage_label, function_label, ingested_at")
SNAPSHOT_COLS = ("project_id, snapshot_id, name, status, disk_size_gb, creation_timestamp, source_disk, "
                 "storage_bytes, region, usage_label, function_label, ingested_at")


def _tie_order(cols: str) -> str:
    return ", ".join(f"{c.strip()} DESC NULLS LAST" for c in cols.split(","))


def latest_sql(table: str, key: str, cols: str, where: str = "TRUE") -> str:
    """Newest row per key; ties broken by the whole row, NULL lowest."""
    return (f"SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY ingested_at DESC NULLS LAST, {_tie_order(cols)}) AS rn FROM {table} "
            f"WHERE {where}) WHERE rn = 1")


def latest_by_run_sql(table: str, key: str, cols: str) -> str:
    """Newest row per key as of each run of the CTE ``runs(run)``."""
    return (f"SELECT run, {cols} FROM (SELECT r.run, {cols}, row_number() OVER (PARTITION BY r.run, {key} "
            f"ORDER BY ingested_at DESC NULLS LAST, {_tie_order(cols)}) AS rn FROM runs r JOIN {table} t "
            f"ON t.ingested_at <= r.run) WHERE rn = 1")


def latest_ctes(by_run: bool = False) -> str:
    make = latest_by_run_sql if by_run else latest_sql
    return (f"li AS ({make('instance_data_import', 'instance_id', INSTANCE_COLS)}),\n"
            f"ld AS ({make('disk_data_import', 'disk_id', DISK_COLS)}),\n"
            f"ls AS ({make('snapshot_data_import', 'snapshot_id', SNAPSHOT_COLS)})")


LATEST_CTES = latest_ctes()

UNATTACHED = "(attached_instance IS NULL OR regexp_matches(attached_instance, '^\\s*$') OR attached_instance = 'None')"


def seg(col: str, key: str) -> str:
    return f"NULLIF(regexp_extract({col}, '(?:^|/){key}/([^/]+)', 1), '')"


def link_ctes(by_run: bool = False) -> str:
    """Default links: disk -> VM by (project, zone, name); snapshot -> disk by the
    source_disk path (own project if none, any zone if none)."""
    r_d = " AND d.run = i.run" if by_run else ""
    r_s = " AND s.run = v.run" if by_run else ""
    rs = "v.run, " if by_run else ""
    return (
        f"vd AS (SELECT i.instance_id, d.* FROM li i JOIN ld d ON d.project_id = i.project_id "
        f"AND d.zone = i.zone AND d.attached_instance = i.name{r_d}),\n"
        "sk AS (SELECT s.*, COALESCE(" + seg("source_disk", "projects") + ", project_id) AS sp, "
        + seg("source_disk", "zones") + " AS sz, " + seg("source_disk", "disks") + " AS sd FROM ls s),\n"
        f"vs AS (SELECT DISTINCT {rs}v.instance_id, s.snapshot_id, s.name, s.status, s.storage_bytes, "
        "s.creation_timestamp, s.usage_label, s.function_label FROM vd v JOIN sk s ON s.sp = v.project_id "
        f"AND s.sd = v.name AND (s.sz IS NULL OR s.sz = v.zone){r_s})"
    )


LINK_CTES = link_ctes()

SNAPSHOT_RATE = "(SELECT max(price_per_gib_month) FROM snapshot_pricing WHERE resource_type = 'snapshot')"


def _verdict(child: str, label: str, by_run: bool = False) -> str:
    same_run = " AND c.run = i.run" if by_run else ""
    return (f"CASE WHEN i.{label} IS NOT NULL AND EXISTS (SELECT 1 FROM {child} c WHERE "
            f"c.instance_id = i.instance_id{same_run} AND c.{label} IS NOT NULL AND c.{label} <> i.{label}) "
            f"THEN 'mismatch' ELSE 'match' END")


def vm_wide_ctes(by_run: bool = False) -> str:
    """One wide row per current VM (per run) with every rollup column (default links)."""
    r = "i.run, " if by_run else ""
    rj_d = " AND d.run = i.run" if by_run else ""
    rj_s = " AND s.run = i.run" if by_run else ""
    using = "(run, instance_id)" if by_run else "(instance_id)"
    return latest_ctes(by_run) + ",\n" + link_ctes(by_run) + f""",
dagg AS (SELECT {r}i.instance_id,
  string_agg(DISTINCT d.type, ',' ORDER BY d.type) AS disk_types,
  COUNT(DISTINCT d.type) AS count_disk_types,
  string_agg(DISTINCT d.name, ',' ORDER BY d.name) AS attached_disk_names,
  COUNT(DISTINCT d.disk_id) AS attached_disk_count,
  CAST(SUM(d.size_gb) AS BIGINT) AS total_disk_size_gib,
  CAST(COALESCE(SUM(CASE WHEN d.type = 'pd-standard' THEN d.size_gb END), 0) AS BIGINT) AS standard_disk_size_gb,
  CAST(COALESCE(SUM(CASE WHEN d.type = 'pd-balanced' THEN d.size_gb END), 0) AS BIGINT) AS balanced_disk_size_gb,
  CAST(COALESCE(SUM(CASE WHEN d.type = 'pd-ssd' THEN d.size_gb END), 0) AS BIGINT) AS ssd_disk_size_gb,
  CAST(COALESCE(SUM(CASE WHEN d.type = 'local-ssd' THEN d.size_gb END), 0) AS BIGINT) AS local_disk_size_gb,
  CAST(COALESCE(SUM(d.size_gb * p.price_per_gib_month), 0) AS DOUBLE) AS disk_cost_monthly
  FROM li i LEFT JOIN vd d ON d.instance_id = i.instance_id{rj_d} LEFT JOIN {PRICE_DP} p ON p.disk_type = d.type
  GROUP BY ALL),
sagg AS (SELECT {r}i.instance_id,
  string_agg(DISTINCT s.name, ',' ORDER BY s.name) AS snapshot_names,
  COUNT(DISTINCT s.snapshot_id) AS snapshot_count,
  SUM(s.storage_bytes) / 1073741824.0 AS snapshots_size_gib
  FROM li i LEFT JOIN vs s ON s.instance_id = i.instance_id{rj_s} GROUP BY ALL),
vw AS (SELECT {r}i.project_id, i.instance_id, i.name AS instance_name, i.status, i.machine_type, i.zone,
  i.usage_label AS instance_usage_label, i.function_label AS instance_function_label,
  i.ingested_at AS last_data_update, i.creation_timestamp, i.last_start_timestamp, i.last_stop_timestamp,
  da.disk_types, da.count_disk_types, da.attached_disk_names, da.attached_disk_count, da.total_disk_size_gib,
  da.standard_disk_size_gb, da.balanced_disk_size_gb, da.ssd_disk_size_gb, da.local_disk_size_gb,
  da.disk_cost_monthly, sa.snapshot_names, sa.snapshot_count, sa.snapshots_size_gib,
  CAST(COALESCE(sa.snapshots_size_gib * {SNAPSHOT_RATE}, 0) AS DOUBLE) AS snapshot_cost_monthly,
  CAST(COALESCE(ip.price_per_hour_usd * 730, 0) AS DOUBLE) AS instance_cost_monthly,
  ip.vcpu,
  {_verdict('vd', 'usage_label', by_run)} AS disk_usage_label_match,
  {_verdict('vd', 'function_label', by_run)} AS disk_function_label_match,
  {_verdict('vs', 'usage_label', by_run)} AS snapshot_usage_label_match,
  {_verdict('vs', 'function_label', by_run)} AS snapshot_function_label_match
  FROM li i JOIN dagg da USING {using} JOIN sagg sa USING {using}
  LEFT JOIN {PRICE_IP} ip ON ip.machine_type = i.machine_type),
vwide AS (SELECT *, instance_cost_monthly + disk_cost_monthly + snapshot_cost_monthly AS total_monthly_cost,
  (disk_usage_label_match = 'mismatch' OR disk_function_label_match = 'mismatch'
   OR snapshot_usage_label_match = 'mismatch' OR snapshot_function_label_match = 'mismatch') AS label_issue,
  attached_disk_count = 0 AS has_no_disks, snapshot_count = 0 AS has_no_snapshots FROM vw)"""


VM_WIDE_CTES = vm_wide_ctes()

VM_DETAILS_SELECT = (
    "project_id, instance_id, instance_name, status, machine_type, zone, instance_usage_label, "
    "instance_function_label, attached_disk_count, total_disk_size_gib, snapshot_count, snapshots_size_gib, "
    "instance_cost_monthly, disk_cost_monthly, snapshot_cost_monthly, total_monthly_cost, label_issue, "
    "has_no_disks, has_no_snapshots, last_data_update")

TAIL = "NULLIF(regexp_extract(s.source_disk, '[^/]*$', 0), '')"

def vm_compat_ctes(by_run: bool = False) -> str:
    """The costed row (per run) with name-only links and sums over distinct values."""
    rd = " AND d.run = i.run" if by_run else ""
    rs = " AND s.run = i.run" if by_run else ""
    r = "run, " if by_run else ""
    return latest_ctes(by_run) + f""",
j AS (SELECT i.*, d.disk_id, d.name AS d_name, d.type AS d_type, d.size_gb AS d_size,
  d.usage_label AS d_usage, d.function_label AS d_function, dp.price_per_gib_month AS d_rate,
  s.snapshot_id, s.name AS s_name, s.storage_bytes AS s_bytes, s.usage_label AS s_usage,
  s.function_label AS s_function
  FROM li i LEFT JOIN ld d ON d.attached_instance = i.name{rd}
  LEFT JOIN ls s ON {TAIL} = d.name{rs}
  LEFT JOIN {PRICE_DP} dp ON dp.disk_type = d.type),
g AS (SELECT {r}project_id, instance_id, name, status, machine_type, zone, usage_label, function_label,
  ingested_at, creation_timestamp, last_start_timestamp, last_stop_timestamp,
  string_agg(DISTINCT d_type, ',' ORDER BY d_type) AS disk_types,
  string_agg(DISTINCT d_name, ',' ORDER BY d_name) AS attached_disk_names,
  COUNT(DISTINCT d_name) AS attached_disk_count,
  CAST(SUM(DISTINCT d_size) AS BIGINT) AS total_disk_size_gib,
  CAST(COALESCE(SUM(DISTINCT d_size * d_rate), 0) AS DOUBLE) AS disk_cost_monthly,
  string_agg(DISTINCT s_name, ',' ORDER BY s_name) AS snapshot_names,
  COUNT(DISTINCT s_name) AS snapshot_count,
  SUM(DISTINCT s_bytes) / 1073741824.0 AS snapshots_size_gib,
  COUNT(*) FILTER (WHERE d_usage IS NOT NULL AND d_usage <> usage_label) AS du,
  COUNT(*) FILTER (WHERE d_function IS NOT NULL AND d_function <> function_label) AS df,
  COUNT(*) FILTER (WHERE s_usage IS NOT NULL AND s_usage <> usage_label) AS su,
  COUNT(*) FILTER (WHERE s_function IS NOT NULL AND s_function <> function_label) AS sf
  FROM j GROUP BY ALL),
vwide AS (SELECT {r}project_id, instance_id, name AS instance_name, status, g.machine_type, zone,
  usage_label AS instance_usage_label, function_label AS instance_function_label,
  attached_disk_count, total_disk_size_gib, snapshot_count, snapshots_size_gib,
  CAST(COALESCE(ip.price_per_hour_usd * 730, 0) AS DOUBLE) AS instance_cost_monthly,
  disk_cost_monthly,
  CAST(COALESCE(snapshots_size_gib * {SNAPSHOT_RATE}, 0) AS DOUBLE) AS snapshot_cost_monthly,
  CAST(COALESCE(ip.price_per_hour_usd * 730, 0) AS DOUBLE) + disk_cost_monthly
    + CAST(COALESCE(snapshots_size_gib * {SNAPSHOT_RATE}, 0) AS DOUBLE) AS total_monthly_cost,
  (du > 0 OR df > 0 OR su > 0 OR sf > 0) AS label_issue,
  attached_disk_count = 0 AS has_no_disks, snapshot_count = 0 AS has_no_snapshots,
  ingested_at AS last_data_update, creation_timestamp, last_start_timestamp, last_stop_timestamp,
  disk_types, attached_disk_names, snapshot_names
  FROM g LEFT JOIN {PRICE_IP} ip ON ip.machine_type = g.machine_type)"""


VM_COMPAT_CTES = vm_compat_ctes()
