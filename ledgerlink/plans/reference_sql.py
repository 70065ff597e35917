"""DuckDB SQL stating what the jobs return, used as an independent check.

Each constant is a complete query over the landed tables registered as views
under their own names (``settlement_events``, ``journal_entries``,
``merchants`` and the lookup tables). The statements are written from the
definitions of the results, not from the Spark code, and tests compare the
two.
"""

from __future__ import annotations

_HASH_NULL = "'_evidence_hash_null_'"


def _h(*columns: str) -> str:
    # DuckDB maps lower-case sharp s to capital sharp s; the hash rule uses the
    # full mapping to "SS", so that letter is mapped first.
    parts = ", ".join(
        f"coalesce(trim(upper(replace(cast({c} as varchar), 'ß', 'SS'))), {_HASH_NULL})"
        for c in columns
    )
    return f"sha256(concat_ws('|', {parts}))"


# Staging, fact, payable entries and the tie-out as chained CTEs.
TIEOUT_CTES = f"""
with s_std as (
    select event_id, settlement_id, merchant_id, upper(event_type) as event_type,
           event_ts as event_ts_utc, event_ts, cast(event_ts as date) as event_date,
           cast(gross_amount as decimal(18,2)) as gross_amount,
           cast(fee_amount as decimal(18,2)) as fee_amount,
           cast(net_amount as decimal(18,2)) as net_amount,
           upper(currency) as currency, upper(status) as status,
           source_updated_at as source_updated_at_utc, source_updated_at,
           'UTC' as source_timezone, 'payments_db.settlement_events' as source_relation
    from settlement_events
),
s_stage as (
    select *, {_h('event_id', 'settlement_id', 'merchant_id', 'event_type', 'event_ts_utc',
                  'gross_amount', 'fee_amount', 'net_amount', 'currency', 'status',
                  'source_updated_at_utc')} as source_record_fingerprint
    from s_std
    qualify row_number() over (
        partition by event_id
        order by source_updated_at desc nulls last, settlement_id asc nulls last,
                 merchant_id asc nulls last, event_ts desc nulls last,
                 event_type asc nulls last, gross_amount asc nulls last,
                 fee_amount asc nulls last, net_amount asc nulls last,
                 currency asc nulls last, status asc nulls last) = 1
),
j_std as (
    select je_id, posting_date, account, entity as legal_entity,
           cast(debit as decimal(18,2)) as debit_amount,
           cast(credit as decimal(18,2)) as credit_amount,
           upper(currency) as currency, memo, created_at as created_at_utc, created_at,
           'UTC' as source_timezone, 'netsuite.journal_entries' as source_relation
    from journal_entries
),
j_stage as (
    select *, {_h('je_id', 'posting_date', 'account', 'legal_entity', 'debit_amount',
                  'credit_amount', 'currency', 'memo', 'created_at_utc')} as source_record_fingerprint
    from j_std
    qualify row_number() over (
        partition by je_id
        order by created_at desc nulls last, posting_date desc nulls last,
                 account asc nulls last, legal_entity asc nulls last, currency asc nulls last,
                 debit_amount asc nulls last, credit_amount asc nulls last,
                 memo asc nulls last) = 1
),
m_std as (
    select merchant_id, merchant_name, legal_entity, upper(country) as country,
           onboarded_at as onboarded_at_utc, onboarded_at, updated_at as updated_at_utc,
           updated_at, 'UTC' as source_timezone, 'crm.merchants' as source_relation
    from merchants
),
m_stage as (
    select *, {_h('merchant_id', 'merchant_name', 'legal_entity', 'country',
                  'onboarded_at_utc', 'updated_at_utc')} as source_record_fingerprint
    from m_std
    qualify row_number() over (
        partition by merchant_id
        order by updated_at desc nulls last, legal_entity asc nulls last,
                 merchant_name asc nulls last, country asc nulls last,
                 onboarded_at asc nulls last) = 1
),
signed as (
    select e.event_id, e.settlement_id, e.merchant_id, m.legal_entity, e.event_type,
           e.event_ts, e.event_date as accounting_date, e.gross_amount, e.fee_amount,
           e.net_amount,
           cast(case when e.event_type in ('SETTLED', 'ADJUSTED') then e.net_amount
                     when e.event_type in ('REVERSED', 'CHARGEBACK') then -abs(e.net_amount)
                end as decimal(18,2)) as signed_net_amount,
           e.currency, e.status, e.source_updated_at, e.source_record_fingerprint,
           e.source_relation
    from s_stage e left join m_stage m on e.merchant_id = m.merchant_id
    where e.status = 'FINAL'
),
fact as (
    select *, {_h('event_id')} as settlement_event_key,
           {_h('event_id', 'settlement_id', 'merchant_id', 'legal_entity', 'accounting_date',
               'currency', 'event_type', 'net_amount', 'signed_net_amount',
               'source_updated_at')} as record_hash
    from signed
),
entries as (
    select je_id, posting_date, legal_entity, currency, account, debit_amount, credit_amount,
           cast(credit_amount - debit_amount as decimal(18,2)) as gl_net_amount, memo,
           created_at, source_record_fingerprint, source_relation
    from j_stage where account = 2100
),
s_tot as (
    select accounting_date as posting_date, legal_entity, currency,
           cast(sum(signed_net_amount) as decimal(38,2)) as settlement_net,
           count(*) as settlement_event_count,
           min(event_ts) as settlement_min_event_ts, max(event_ts) as settlement_max_event_ts,
           max(source_updated_at) as latest_settlement_source_updated_at
    from fact group by all
),
g_tot as (
    select posting_date, legal_entity, currency,
           cast(sum(gl_net_amount) as decimal(38,2)) as gl_net, count(*) as gl_entry_count,
           min(created_at) as gl_min_created_at, max(created_at) as gl_max_created_at,
           max(created_at) as latest_gl_created_at
    from entries group by all
)
"""

# Statements on the tie-out read it from a table named ``tieout``.
DIGEST_CTE = """,
digest_parts as (
    select *, tieout_key || '|' || evidence_hash || '|'
              || cast(latest_source_activity_at as varchar) || '|' || tieout_fingerprint as part
    from tieout
)
"""

STANDARDIZE_SETTLEMENTS = TIEOUT_CTES + "select * exclude (source_timezone, source_relation), source_timezone, source_relation from s_std"
STANDARDIZE_JOURNAL = TIEOUT_CTES + "select * from j_std"
STANDARDIZE_MERCHANTS = TIEOUT_CTES + "select * from m_std"
STAGE_SETTLEMENT_EVENTS = TIEOUT_CTES + "select * from s_stage"
STAGE_JOURNAL_ENTRIES = TIEOUT_CTES + "select * from j_stage"
STAGE_MERCHANTS = TIEOUT_CTES + "select * from m_stage"
FINAL_SETTLEMENT_EVENTS = TIEOUT_CTES + "select * from s_stage where status = 'FINAL'"
SIGNED_SETTLEMENT_EVENTS = TIEOUT_CTES + "select * from signed"
ATTACH_CURRENT_ENTITY = TIEOUT_CTES + (
    "select event_id, merchant_id, legal_entity, accounting_date, event_ts from signed"
)
SIGN_SETTLEMENT_AMOUNTS = TIEOUT_CTES + (
    "select event_id, event_type, net_amount, signed_net_amount from signed"
)
SETTLEMENT_FACT = TIEOUT_CTES + "select * from fact"
MERCHANT_PAYABLE_ENTRIES = TIEOUT_CTES + "select * from entries"
SETTLEMENT_DAILY_TOTALS = TIEOUT_CTES + "select * from s_tot"
GL_DAILY_TOTALS = TIEOUT_CTES + "select * from g_tot"
TIEOUT_REPORT = TIEOUT_CTES + """
select posting_date, legal_entity, currency, settlement_net, gl_net, variance,
       reconciliation_status, investigation_priority, evidence_hash
from tieout order by posting_date, legal_entity, currency limit 100
"""

RUN_SUMMARY = TIEOUT_CTES + """
select count(*) as row_count,
       count(*) filter (where reconciliation_status = 'MATCHED') as matched_count,
       count(*) filter (where reconciliation_status <> 'MATCHED') as exception_count,
       count(*) filter (where reconciliation_status = 'AMOUNT_VARIANCE') as amount_variance_count,
       count(*) filter (where reconciliation_status = 'GL_ONLY') as gl_only_count,
       count(*) filter (where reconciliation_status = 'SETTLEMENT_ONLY') as settlement_only_count
from tieout
"""
OUTPUT_FINGERPRINT = TIEOUT_CTES + DIGEST_CTE + """
select sha256(coalesce(string_agg(part, '||' order by posting_date, legal_entity, currency,
                                  evidence_hash, tieout_fingerprint), '')) as output_fingerprint
from digest_parts
"""
REPLAY_FINGERPRINT = TIEOUT_CTES + DIGEST_CTE + """
select count(*) as row_count,
       md5(string_agg(part, '||' order by posting_date, legal_entity, currency,
                      evidence_hash, tieout_fingerprint)) as output_md5
from digest_parts
"""
PER_DATE_DIGEST_FINGERPRINT = TIEOUT_CTES + DIGEST_CTE + """
select posting_date, count(*) as row_count,
       sha256(coalesce(string_agg(part, '||' order by legal_entity, currency, evidence_hash,
                                  tieout_fingerprint), '')) as date_digest
from digest_parts group by posting_date
"""

DUPLICATE_GRAIN_ROWS = TIEOUT_CTES + """
select posting_date, legal_entity, currency, count(*) as row_count
from tieout group by all having count(*) > 1
"""
STATUS_CONSISTENCY_VIOLATIONS = TIEOUT_CTES + """
select * from tieout
where (variance = 0 and variance_status <> 'PASS')
   or (variance <> 0 and variance_status <> 'FAIL')
   or (not has_settlement_activity and has_gl_activity and reconciliation_status <> 'GL_ONLY')
   or (has_settlement_activity and not has_gl_activity and reconciliation_status <> 'SETTLEMENT_ONLY')
   or (has_settlement_activity and has_gl_activity and variance = 0 and reconciliation_status <> 'MATCHED')
   or (has_settlement_activity and has_gl_activity and variance <> 0 and reconciliation_status <> 'AMOUNT_VARIANCE')
"""
MATERIAL_VARIANCES = TIEOUT_CTES + """
select posting_date, legal_entity, currency, settlement_net, gl_net, variance,
       absolute_variance, settlement_event_count, gl_entry_count
from tieout where absolute_variance > 1000
"""
EXCEPTION_RATE_ALERT = TIEOUT_CTES + """
select * from (
    select count(*) as total_rows,
           count(*) filter (where reconciliation_status <> 'MATCHED') as exception_rows,
           round(100.0 * count(*) filter (where reconciliation_status <> 'MATCHED') / count(*), 2)
               as exception_pct,
           50 as threshold_pct
    from tieout
) where total_rows > 0 and 100.0 * exception_rows / total_rows > 50
"""
MATERIALITY_BY_ENTITY = TIEOUT_CTES + """
, limits as (
    select legal_entity, currency, max(threshold) as threshold
    from materiality_thresholds group by all
)
select t.posting_date, t.legal_entity, t.currency, t.settlement_net, t.gl_net, t.variance,
       t.absolute_variance, t.settlement_event_count, t.gl_entry_count,
       cast(coalesce(l.threshold, 1000) as decimal(18,2)) as threshold
from tieout t left join limits l
  on t.legal_entity = l.legal_entity and t.currency = l.currency
where t.absolute_variance > coalesce(l.threshold, 1000)
"""
DAILY_EXCEPTION_RATE_CTE = """
, daily as (
    select posting_date, count(*) as total_rows,
           count(*) filter (where reconciliation_status <> 'MATCHED') as exception_rows,
           100.0 * count(*) filter (where reconciliation_status <> 'MATCHED') / count(*)
               as exception_pct
    from tieout where posting_date is not null group by posting_date
)
"""
DAILY_EXCEPTION_RATE = TIEOUT_CTES + DAILY_EXCEPTION_RATE_CTE + "select * from daily"
ROLLING_EXCEPTION_RATE_ANOMALY = TIEOUT_CTES + DAILY_EXCEPTION_RATE_CTE + """
, scored as (
    select d.posting_date, d.exception_pct, avg(b.exception_pct) as baseline_mean,
           stddev_samp(b.exception_pct) as baseline_stddev, count(b.posting_date) as baseline_days
    from daily d join daily b
      on b.posting_date between d.posting_date - interval 7 day and d.posting_date - interval 1 day
    group by d.posting_date, d.exception_pct
)
select posting_date, exception_pct, baseline_mean, baseline_stddev, baseline_days
from scored
where baseline_days >= 2 and exception_pct > baseline_mean + 2 * baseline_stddev
"""
CLOSE_STATUS_BY_ENTITY = TIEOUT_CTES + """
select posting_date, legal_entity, count(*) as cell_count,
       count(*) filter (where reconciliation_status = 'MATCHED') as matched_count,
       count(*) - count(*) filter (where reconciliation_status = 'MATCHED') as exception_count,
       count(*) filter (where investigation_priority = 'HIGH') as high_priority_count,
       cast(sum(absolute_variance) as decimal(38,2)) as total_absolute_variance,
       coalesce(list_sort(list_distinct(list(currency) filter (where currency is not null))),
                []::varchar[]) as currencies
from tieout group by all
"""
EXCEPTION_MERCHANT_DRILLDOWN = TIEOUT_CTES + """
select t.posting_date, t.legal_entity, t.currency, f.merchant_id, count(*) as event_count,
       cast(coalesce(sum(f.signed_net_amount), 0) as decimal(38,2)) as signed_net_total,
       case when any_value(t.settlement_net) = 0 then null
            else cast(coalesce(sum(f.signed_net_amount), 0) as double)
                 / cast(any_value(t.settlement_net) as double) end as share_of_net
from tieout t join fact f
  on f.accounting_date = t.posting_date and f.legal_entity = t.legal_entity
 and f.currency = t.currency
where t.reconciliation_status in ('AMOUNT_VARIANCE', 'SETTLEMENT_ONLY')
group by t.posting_date, t.legal_entity, t.currency, f.merchant_id
"""
PENDING_SETTLEMENT_BACKLOG = TIEOUT_CTES + """
select e.event_date, m.legal_entity, e.currency, count(*) as pending_events,
       cast(coalesce(sum(e.net_amount), 0) as decimal(38,2)) as pending_net,
       min(e.source_updated_at) as oldest_update
from s_stage e left join m_stage m on e.merchant_id = m.merchant_id
where e.status = 'PENDING' group by all
"""
ORPHAN_SETTLEMENT_MERCHANTS = TIEOUT_CTES + """
select f.merchant_id,
       case when f.merchant_id is null then 'NULL_MERCHANT_ID'
            when f.merchant_id not in (select merchant_id from merchants where merchant_id is not null)
                 then 'UNKNOWN_MERCHANT'
            else 'NULL_ENTITY' end as reason,
       count(*) as event_count,
       cast(coalesce(sum(f.signed_net_amount), 0) as decimal(38,2)) as signed_net_total
from fact f where f.legal_entity is null group by f.merchant_id
"""
ENTITY_SPELLING_COLLISIONS = TIEOUT_CTES + """
, spellings as (
    select legal_entity as spelling, 1 as m, 0 as j from m_stage where legal_entity is not null
    union all
    select legal_entity, 0, 1 from j_stage where legal_entity is not null
), counted as (
    select spelling, trim(upper(spelling)) as normalized_entity,
           cast(sum(m) as bigint) as merchant_rows, cast(sum(j) as bigint) as journal_rows
    from spellings group by spelling
)
select normalized_entity, spelling, merchant_rows, journal_rows from counted
where normalized_entity in (
    select normalized_entity from counted group by normalized_entity having count(*) >= 2)
"""
UNCOUNTED_AMOUNTS = TIEOUT_CTES + """
select accounting_date as posting_date, legal_entity, currency, 'SETTLEMENT' as side,
       count(*) as uncounted_rows
from fact where signed_net_amount is null group by all
union all
select posting_date, legal_entity, currency, 'GL' as side, count(*) as uncounted_rows
from entries where gl_net_amount is null group by all
"""
LATENESS_PROFILE = TIEOUT_CTES + """
select accounting_date, count(*) as event_count,
       count(*) filter (where cast(source_updated_at as date) - accounting_date >= 1) as late_count,
       count(*) filter (where cast(source_updated_at as date) - accounting_date > 14)
           as beyond_window_count,
       cast(max(cast(source_updated_at as date) - accounting_date) as integer) as max_lag_days
from fact
where accounting_date is not null and source_updated_at is not null
group by accounting_date
"""

_ACCEPTED_TYPES = "('SETTLED', 'REVERSED', 'ADJUSTED', 'CHARGEBACK')"
_ACCEPTED_STATUSES = "('PENDING', 'FINAL')"

NULL_REQUIRED_COLUMNS = "\nunion all\n".join(
    f"select '{c}' as column_name, event_id, source_updated_at, status "
    f"from settlement_events where {c} is null"
    for c in ("event_id", "settlement_id", "merchant_id", "event_type", "status", "currency",
              "source_updated_at")
)
DUPLICATE_KEY_VALUES = """
select 'journal_entries' as table_name, 'je_id' as column_name, je_id as value,
       count(*) as occurrences
from journal_entries where je_id is not null group by je_id having count(*) > 1
union all
select 'merchants', 'merchant_id', merchant_id, count(*)
from merchants where merchant_id is not null group by merchant_id having count(*) > 1
"""
UNACCEPTED_VALUES = f"""
select 'event_type' as column_name, event_type as value, count(*) as occurrences
from settlement_events where event_type not in {_ACCEPTED_TYPES} group by event_type
union all
select 'status', status, count(*)
from settlement_events where status not in {_ACCEPTED_STATUSES} group by status
"""
SOURCE_FRESHNESS_CHECK = """
select source_name, loaded_at_column, max_loaded_at,
       case when max_loaded_at is null
              or max_loaded_at < timestamp '2026-07-31 00:00:00' - interval 90 day
            then 'warn' else 'pass' end as status
from (
    select 'settlement_events' as source_name, 'source_updated_at' as loaded_at_column,
           max(source_updated_at) as max_loaded_at from settlement_events
    union all
    select 'journal_entries', 'created_at', max(created_at) from journal_entries
    union all
    select 'merchants', 'updated_at', max(updated_at) from merchants
)
"""
LOAD_EXTRACTS = """
select 'settlement_events' as table_name, count(*) as row_count from settlement_events
union all select 'journal_entries', count(*) from journal_entries
union all select 'merchants', count(*) from merchants
"""

# Merchant entity history: versions once each, first per change time in the
# staging order, unchanged entities folded, ranges closed by the next one.
ENTITY_HISTORY_CTES = TIEOUT_CTES + """
, m_versions as (
    select * from (select distinct * from m_std) where updated_at is not null
    qualify row_number() over (
        partition by merchant_id, updated_at
        order by legal_entity asc nulls last, merchant_name asc nulls last,
                 country asc nulls last, onboarded_at asc nulls last) = 1
), m_marked as (
    select *,
           row_number() over (partition by merchant_id order by updated_at) as n,
           lag(legal_entity) over (partition by merchant_id order by updated_at) as previous
    from m_versions
), m_kept as (
    select merchant_id, legal_entity,
           case when n = 1 then coalesce(onboarded_at, updated_at) else updated_at end as valid_from,
           updated_at
    from m_marked where n = 1 or legal_entity is distinct from previous
), history as (
    select merchant_id, legal_entity, valid_from,
           lead(valid_from) over (partition by merchant_id order by updated_at) as valid_to
    from m_kept
), as_of as (
    select e.event_id, e.merchant_id, e.event_ts, e.event_date as accounting_date,
           h.legal_entity, e.currency,
           cast(case when e.event_type in ('SETTLED', 'ADJUSTED') then e.net_amount
                     when e.event_type in ('REVERSED', 'CHARGEBACK') then -abs(e.net_amount)
                end as decimal(18,2)) as signed_net_amount
    from s_stage e left join history h
      on e.merchant_id = h.merchant_id and h.valid_from <= e.event_ts
     and (h.valid_to is null or e.event_ts < h.valid_to)
    where e.status = 'FINAL'
)
"""
ENTITY_HISTORY = ENTITY_HISTORY_CTES + """
select merchant_id, legal_entity, valid_from, valid_to, valid_to is null as is_current_record
from history
"""
CURRENT_ENTITY_HISTORY = TIEOUT_CTES + """
select merchant_id, merchant_name, legal_entity, country, onboarded_at as valid_from,
       cast(null as timestamp) as valid_to, true as is_current_record, updated_at,
       source_record_fingerprint, source_relation
from m_stage
"""
ATTACH_ENTITY_AS_OF = ENTITY_HISTORY_CTES + "select * from as_of"
MERCHANT_ENTITY_MOVES = ENTITY_HISTORY_CTES + """
select merchant_id, from_entity, to_entity, moved_at from (
    select merchant_id,
           lag(legal_entity) over (partition by merchant_id order by valid_from) as from_entity,
           legal_entity as to_entity, valid_from as moved_at,
           row_number() over (partition by merchant_id order by valid_from) as n
    from history
) where n > 1
"""
ENTITY_RESTATEMENT_IMPACT = ENTITY_HISTORY_CTES + """
, cur as (
    select accounting_date as posting_date, legal_entity, currency,
           coalesce(sum(signed_net_amount), 0) as net, count(*) as events
    from fact group by all
), as_of_totals as (
    select accounting_date as posting_date, legal_entity, currency,
           coalesce(sum(signed_net_amount), 0) as net, count(*) as events
    from as_of group by all
), both_sides as (
    select coalesce(c.posting_date, a.posting_date) as posting_date,
           case when c.events is not null then c.legal_entity else a.legal_entity end as legal_entity,
           case when c.events is not null then c.currency else a.currency end as currency,
           cast(coalesce(c.net, 0) as decimal(38,2)) as current_net,
           cast(coalesce(a.net, 0) as decimal(38,2)) as as_of_net,
           coalesce(c.events, 0) as current_events, coalesce(a.events, 0) as as_of_events
    from cur c full outer join as_of_totals a
      on c.posting_date is not distinct from a.posting_date
     and c.legal_entity is not distinct from a.legal_entity
     and c.currency is not distinct from a.currency
)
select posting_date, legal_entity, currency, current_net, as_of_net,
       cast(current_net - as_of_net as decimal(38,2)) as difference,
       current_events, as_of_events
from both_sides
where current_net <> as_of_net or current_events <> as_of_events
"""
RETRACTED_FINAL_EVENTS = TIEOUT_CTES + """
select f.event_id, f.last_final_updated_at, s.status as latest_status,
       s.source_updated_at as latest_updated_at
from (select event_id, max(source_updated_at) as last_final_updated_at
      from s_std where status = 'FINAL' group by event_id) f
join s_stage s on s.event_id = f.event_id
where s.status is null or s.status <> 'FINAL'
"""
VERSION_ORDER_TIES = TIEOUT_CTES + """
, firsts as (
    select * from (select distinct * from s_std)
    qualify rank() over (
        partition by event_id
        order by source_updated_at desc nulls last, settlement_id asc nulls last,
                 merchant_id asc nulls last, event_ts desc nulls last) = 1
), counted as (
    select event_id, count(*) as tied_versions,
           count(distinct currency) + max(case when currency is null then 1 else 0 end) as n_currency,
           count(distinct event_type) + max(case when event_type is null then 1 else 0 end) as n_event_type,
           count(distinct fee_amount) + max(case when fee_amount is null then 1 else 0 end) as n_fee_amount,
           count(distinct gross_amount) + max(case when gross_amount is null then 1 else 0 end) as n_gross_amount,
           count(distinct net_amount) + max(case when net_amount is null then 1 else 0 end) as n_net_amount,
           count(distinct status) + max(case when status is null then 1 else 0 end) as n_status
    from firsts group by event_id
)
select event_id, tied_versions,
       list_filter([
           case when n_currency > 1 then 'currency' end,
           case when n_event_type > 1 then 'event_type' end,
           case when n_fee_amount > 1 then 'fee_amount' end,
           case when n_gross_amount > 1 then 'gross_amount' end,
           case when n_net_amount > 1 then 'net_amount' end,
           case when n_status > 1 then 'status' end], lambda x: x is not null) as differing_columns
from counted where tied_versions >= 2
"""
FACT_BY_BUSINESS_KEY = TIEOUT_CTES + f"""
, by_key as (
    select *, {_h('event_id', 'settlement_id', 'merchant_id', 'event_type', 'event_ts_utc',
                  'gross_amount', 'fee_amount', 'net_amount', 'currency', 'status',
                  'source_updated_at_utc')} as source_record_fingerprint
    from s_std
    qualify row_number() over (
        partition by settlement_id, event_type, event_ts
        order by source_updated_at desc nulls last, settlement_id asc nulls last,
                 merchant_id asc nulls last, event_ts desc nulls last,
                 event_type asc nulls last, gross_amount asc nulls last,
                 fee_amount asc nulls last, net_amount asc nulls last,
                 currency asc nulls last, status asc nulls last, event_id asc nulls last) = 1
), keyed as (
    select e.event_id, e.settlement_id, e.merchant_id, m.legal_entity, e.event_type,
           e.event_ts, e.event_date as accounting_date, e.gross_amount, e.fee_amount,
           e.net_amount,
           cast(case when e.event_type in ('SETTLED', 'ADJUSTED') then e.net_amount
                     when e.event_type in ('REVERSED', 'CHARGEBACK') then -abs(e.net_amount)
                end as decimal(18,2)) as signed_net_amount,
           e.currency, e.status, e.source_updated_at, e.source_record_fingerprint,
           e.source_relation
    from by_key e left join m_stage m on e.merchant_id = m.merchant_id
    where e.status = 'FINAL'
)
select *, {_h('settlement_id', 'event_type', 'event_ts')} as settlement_event_key,
       {_h('event_id', 'settlement_id', 'merchant_id', 'legal_entity', 'accounting_date',
           'currency', 'event_type', 'net_amount', 'signed_net_amount',
           'source_updated_at')} as record_hash
from keyed
"""
CERTIFY_PERIODS = TIEOUT_CTES + """
, approved as (select distinct posting_date, legal_entity from period_approvals),
latest_resolution as (
    select posting_date, legal_entity, currency,
           bool_or(resolution_code <> 'REOPENED') as settled
    from (select *, max(resolved_at) over (partition by posting_date, legal_entity, currency)
                        as latest_at
          from variance_resolutions)
    where resolved_at = latest_at
    group by all
)
select t.* exclude (certification_status),
       case when a.posting_date is not null
             and (t.reconciliation_status = 'MATCHED' or coalesce(r.settled, false))
            then 'FINAL' else 'PROVISIONAL' end as certification_status
from tieout t
left join approved a on a.posting_date = t.posting_date and a.legal_entity = t.legal_entity
left join latest_resolution r
  on r.posting_date = t.posting_date and r.legal_entity = t.legal_entity and r.currency = t.currency
"""


def _checks_sql(relation: str, table: str, not_null=(), unique=(), accepted=None,
                severity: str = "error") -> list[str]:
    parts = []
    for c in not_null:
        parts.append(
            f"select '{table}' as table_name, 'not_null' as check_name, '{c}' as column_name, "
            f"'{severity}' as severity, count(*) filter (where {c} is null) as failures from {relation}"
        )
    for c in unique:
        parts.append(
            f"select '{table}', 'unique', '{c}', '{severity}', "
            f"(select count(*) from (select {c} from {relation} where {c} is not null "
            f"group by {c} having count(*) > 1))"
        )
    for c, values in (accepted or {}).items():
        listed = ", ".join(f"'{v}'" for v in values)
        parts.append(
            f"select '{table}', 'accepted_values', '{c}', '{severity}', "
            f"count(distinct {c}) filter (where {c} not in ({listed})) from {relation}"
        )
    return parts


def _with_status(parts: list[str]) -> str:
    body = "\nunion all\n".join(parts)
    return f"""
select table_name, check_name, column_name, severity, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' when severity = 'error' then 'fail' else 'warn' end as status
from (
{body}
)
"""


_TYPES = ("SETTLED", "REVERSED", "ADJUSTED", "CHARGEBACK")
_STATUSES = ("PENDING", "FINAL")
_SOURCE_PARTS = (
    _checks_sql("settlement_events", "settlement_events",
                not_null=("event_id", "settlement_id", "merchant_id", "event_type", "status",
                          "currency", "source_updated_at"),
                accepted={"event_type": _TYPES, "status": _STATUSES})
    + _checks_sql("journal_entries", "journal_entries",
                  not_null=("je_id", "posting_date", "account", "entity", "currency", "created_at"),
                  unique=("je_id",))
    + _checks_sql("merchants", "merchants",
                  not_null=("merchant_id", "legal_entity", "country", "updated_at"),
                  unique=("merchant_id",))
)
_STAGING_PARTS = (
    _checks_sql("s_stage", "stage_settlement_events",
                not_null=("event_id", "settlement_id", "merchant_id", "event_type", "event_ts",
                          "event_ts_utc", "event_date", "gross_amount", "fee_amount",
                          "net_amount", "currency", "status", "source_updated_at",
                          "source_updated_at_utc", "source_timezone", "source_relation"),
                unique=("event_id",),
                accepted={"event_type": _TYPES, "status": _STATUSES, "source_timezone": ("UTC",)})
    + _checks_sql("j_stage", "stage_journal_entries",
                  not_null=("je_id", "posting_date", "account", "legal_entity", "currency",
                            "created_at_utc", "source_timezone", "source_relation"),
                  unique=("je_id",), accepted={"source_timezone": ("UTC",)})
    + _checks_sql("m_stage", "stage_merchants",
                  not_null=("merchant_id", "legal_entity", "country", "updated_at_utc",
                            "source_timezone", "source_relation"),
                  unique=("merchant_id",), accepted={"source_timezone": ("UTC",)})
)
_FACT_PARTS = _checks_sql(
    "fact", "settlement_fact",
    not_null=("settlement_event_key", "event_id", "settlement_id", "merchant_id", "legal_entity",
              "accounting_date", "currency", "signed_net_amount", "record_hash"),
    unique=("settlement_event_key", "event_id"),
)
_TIEOUT_REQUIRED = (
    "tieout_key", "posting_date", "legal_entity", "currency", "settlement_net", "gl_net",
    "variance", "absolute_variance", "variance_direction", "variance_status",
    "reconciliation_status", "has_settlement_activity", "has_gl_activity",
    "settlement_event_count", "gl_entry_count", "needs_investigation", "investigation_priority",
    "deterministic_root_cause_hint", "evidence_hash", "latest_source_activity_at",
    "tieout_fingerprint", "certification_status",
)
_TIEOUT_PARTS = _checks_sql(
    "tieout", "merchant_payable_tieout",
    not_null=_TIEOUT_REQUIRED,
    unique=("tieout_key",),
    accepted={
        "variance_direction": ("NO_VARIANCE", "SETTLEMENT_GREATER_THAN_GL", "GL_GREATER_THAN_SETTLEMENT"),
        "variance_status": ("PASS", "FAIL"),
        "reconciliation_status": ("MATCHED", "AMOUNT_VARIANCE", "GL_ONLY", "SETTLEMENT_ONLY"),
        "investigation_priority": ("LOW", "MEDIUM", "HIGH"),
        "certification_status": ("PROVISIONAL", "FINAL"),
    },
) + [
    "select 'merchant_payable_tieout', 'unique_combination', 'posting_date,legal_entity,currency', "
    "'error', (select count(*) from (select 1 from tieout group by posting_date, legal_entity, "
    "currency having count(*) > 1))",
    "select 'merchant_payable_tieout', 'valid_reconciliation_status', null, 'error', "
    "(select count(*) from status_violations)",
    "select 'merchant_payable_tieout', 'no_material_variance', null, 'warn', "
    "(select count(*) from tieout where absolute_variance > 1000)",
    "select 'merchant_payable_tieout', 'exception_rate_anomaly', null, 'warn', "
    "(select count(*) from (select count(*) as n, count(*) filter "
    "(where reconciliation_status <> 'MATCHED') as e from tieout) where n > 0 and 100.0 * e / n > 50)",
]
_STATUS_VIOLATIONS_CTE = (
    ", status_violations as ("
    + STATUS_CONSISTENCY_VIOLATIONS[len(TIEOUT_CTES):]
    + ")\n"
)
_FRESHNESS_PART = f"""
select source_name, 'freshness', loaded_at_column, 'warn',
       case when status = 'warn' then 1 else 0 end
from ({SOURCE_FRESHNESS_CHECK})
"""

SOURCE_CONTRACT_CHECKS = _with_status(list(_SOURCE_PARTS))
STAGING_CONTRACT_CHECKS = TIEOUT_CTES + _with_status(list(_STAGING_PARTS))
FACT_CONTRACT_CHECKS = TIEOUT_CTES + _with_status(list(_FACT_PARTS))
TIEOUT_CONTRACT_CHECKS = TIEOUT_CTES + _STATUS_VIOLATIONS_CTE + _with_status(list(_TIEOUT_PARTS))
CONTROL_RESULTS_SUMMARY = TIEOUT_CTES + _STATUS_VIOLATIONS_CTE + _with_status(
    list(_SOURCE_PARTS) + list(_STAGING_PARTS) + list(_FACT_PARTS) + list(_TIEOUT_PARTS)
    + [_FRESHNESS_PART]
)
