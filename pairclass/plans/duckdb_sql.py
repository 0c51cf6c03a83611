"""DuckDB SQL stating what several jobs return, used to cross-check them.

Each constant is one self-contained query over views named after the tables
(pair_rows, chains, submitted_scores, header_lines, wide_lines). They restate
the rules of the jobs (latest delivery wins, the strict parse rule, the keyed
split, closed-form naive Bayes, ties-half AUC) in plain SQL.
"""

from __future__ import annotations

# Strict parse rule: strip ASCII spaces and tabs; optional sign, digits,
# optional fraction; integers truncate toward zero and must fit in 32 bits.
_VALID = "regexp_full_match(trim({c}, ' \t'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')"
_INT_PART = "split_part(trim({c}, ' \t'), '.', 1)"


def _int(c: str) -> str:
    part = _INT_PART.format(c=c)
    return (f"CASE WHEN {_VALID.format(c=c)} THEN TRY_CAST(CASE WHEN {part} IN ('', '+', '-') "
            f"THEN '0' ELSE {part} END AS INTEGER) END")


def _real(c: str) -> str:
    return f"CASE WHEN {_VALID.format(c=c)} THEN TRY_CAST(trim({c}, ' \t') AS FLOAT) END"


_CURRENT = """current AS (
  SELECT * FROM pair_rows
  QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY loaded_at DESC) = 1
)"""

_TYPED = f"""typed AS (
  SELECT pair_id,
         {_real('aa_freq_global_y')} AS aa_freq_global_y,
         {_real('predsa_freq_global_0')} AS predsa_freq_global_0,
         {_int('pssm_r1_m1_d')} AS pssm_r1_m1_d,
         {_int('pssm_r1_4_n')} AS pssm_r1_4_n,
         {_int('pssm_r1_4_a')} AS pssm_r1_4_a,
         {_int('pssm_central_m1_v')} AS pssm_central_m1_v,
         {_int('class')} AS label
  FROM current
),
samples AS (
  SELECT *, coalesce(aa_freq_global_y IS NOT NULL AND predsa_freq_global_0 IS NOT NULL
                     AND pssm_r1_m1_d IS NOT NULL AND pssm_r1_4_n IS NOT NULL AND pssm_r1_4_a IS NOT NULL
                     AND pssm_central_m1_v IS NOT NULL AND label IN (0, 1), false) AS valid
  FROM typed
),
rows AS (
  SELECT pair_id, label,
         CAST(aa_freq_global_y AS DOUBLE) AS x0, CAST(predsa_freq_global_0 AS DOUBLE) AS x1,
         CAST(pssm_r1_m1_d AS DOUBLE) AS x2, CAST(pssm_r1_4_n AS DOUBLE) AS x3,
         CAST(pssm_r1_4_a AS DOUBLE) AS x4, CAST(pssm_central_m1_v AS DOUBLE) AS x5,
         ('0x' || substr(md5('1234:' || CAST(pair_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM samples WHERE valid
)"""

_FEATURES = ["aa_freq_global_y", "predsa_freq_global_0", "pssm_r1_m1_d", "pssm_r1_4_n", "pssm_r1_4_a",
             "pssm_central_m1_v"]

CURRENT_PAIRS_SQL = f"WITH {_CURRENT} SELECT * FROM current"

TYPED_SAMPLES_SQL = f"WITH {_CURRENT}, {_TYPED} SELECT * FROM samples"

KEYED_SPLIT_SQL = f"""WITH {_CURRENT}, {_TYPED}
SELECT pair_id, u, CASE WHEN u < 0.6 THEN 'train' ELSE 'test' END AS side FROM rows"""

LABELLED_VECTORS_SQL = f"""WITH {_CURRENT}, {_TYPED}
SELECT pair_id, label, [x0, x1, x2, x3, x4, x5] AS features FROM rows"""

MINMAX_RANGES_SQL = f"""WITH {_CURRENT}, {_TYPED}
SELECT * FROM (VALUES
  {", ".join(f"({i}, '{c}', (SELECT min(x{i}) FROM rows), (SELECT max(x{i}) FROM rows))"
             for i, c in enumerate(_FEATURES))}
) AS t(position, feature, min, max)"""

LABEL_INDEX_SQL = f"""WITH {_CURRENT}, {_TYPED}
SELECT CAST(label AS VARCHAR) AS label, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(label AS VARCHAR)) - 1 AS DOUBLE) AS label_index
FROM rows GROUP BY 1"""


def _naive_bayes(share: float, s: float, train_ranges: bool = False, output: str = "metrics") -> str:
    where = f" WHERE u < {share}" if train_ranges else ""
    clip = (lambda e: f"least(greatest({e}, 0.0), 1.0)") if train_ranges else (lambda e: e)
    scaled = ", ".join(
        clip(f"CASE WHEN r.hi{i} = r.lo{i} THEN 0.5 ELSE (x{i} - r.lo{i}) / (r.hi{i} - r.lo{i}) END") + f" AS z{i}"
        for i in range(6))
    ranges = ", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(6))
    total = " + ".join(f"t{i}" for i in range(6))
    thetas = ", ".join(f"ln((t{i} + {s}) / ({total} + 6 * {s})) AS th{i}" for i in range(6))
    raw = " + ".join(f"m.th{i} * z{i}" for i in range(6))
    ctes = f"""WITH {_CURRENT}, {_TYPED},
ranges AS (SELECT {ranges} FROM rows{where}),
scaled AS (SELECT pair_id, label, u, {scaled} FROM rows, ranges r),
train AS (SELECT * FROM scaled WHERE u < {share}),
n AS (SELECT count(*) AS n FROM train),
classes AS (SELECT * FROM (VALUES (0), (1)) AS c(label)),
stats AS (
  SELECT c.label, count(t.pair_id) AS n_c, {", ".join(f"coalesce(sum(t.z{i}), 0) AS t{i}" for i in range(6))}
  FROM classes c LEFT JOIN train t ON t.label = c.label GROUP BY c.label
),
model AS (SELECT label, n_c, ln((n_c + {s}) / ((SELECT n FROM n) + 2 * {s})) AS prior, {thetas} FROM stats),
scores AS (
  SELECT z.pair_id, z.label AS y, m.label AS c, m.prior + {raw} AS raw
  FROM scaled z, model m WHERE z.u >= {share}
),
pred AS (
  SELECT pair_id, any_value(y) AS y, max(raw) FILTER (WHERE c = 0) AS raw_0, max(raw) FILTER (WHERE c = 1) AS raw_1
  FROM scores GROUP BY pair_id
)"""
    if output == "scores":
        return ctes + """
SELECT pair_id, y AS label, raw_0, raw_1, exp(raw_1) / (exp(raw_0) + exp(raw_1)) AS probability,
       CASE WHEN raw_0 >= raw_1 THEN 0 ELSE 1 END AS prediction
FROM pred"""
    return ctes + f""",
counts AS (
  SELECT count(*) FILTER (WHERE valid AND u < {share}) AS n_train,
         count(*) FILTER (WHERE valid AND u >= {share}) AS n_test,
         count(*) FILTER (WHERE NOT valid) AS n_invalid
  FROM (SELECT s.valid, ('0x' || substr(md5('1234:' || CAST(s.pair_id AS VARCHAR)), 1, 8))::BIGINT
               / 4294967296.0 AS u FROM samples s)
),
acc AS (SELECT avg(CAST((CASE WHEN raw_0 >= raw_1 THEN 0 ELSE 1 END) = y AS DOUBLE)) AS a FROM pred)
SELECT n_train, n_test, n_invalid, (SELECT a FROM acc) AS accuracy, 1 - (SELECT a FROM acc) AS error
FROM counts"""


NAIVE_BAYES_60_40_SQL = _naive_bayes(0.6, 1.0)
NAIVE_BAYES_70_30_SQL = _naive_bayes(0.7, 0.5)
NAIVE_BAYES_TRAIN_SCALER_SQL = _naive_bayes(0.6, 1.0, train_ranges=True)
NAIVE_BAYES_SCORES_SQL = _naive_bayes(0.6, 1.0, output="scores")

CLASS_BALANCE_SQL = f"""WITH {_CURRENT},
o AS (SELECT CASE {_int('class')} WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE 'invalid' END AS outcome FROM current),
k AS (SELECT * FROM (VALUES ('0'), ('1'), ('invalid')) AS t(outcome)),
c AS (SELECT k.outcome, count(o.outcome) AS n_rows FROM k LEFT JOIN o USING (outcome) GROUP BY k.outcome)
SELECT outcome, n_rows, n_rows / (SELECT count(*) FROM current) AS share,
       (SELECT CASE WHEN sum(n_rows) FILTER (WHERE outcome = '1') > 0
               THEN sum(n_rows) FILTER (WHERE outcome = '0') / sum(n_rows) FILTER (WHERE outcome = '1') END FROM c)
         AS imbalance
FROM c"""

CLASS_BALANCE_BY_CHAIN_SQL = f"""WITH {_CURRENT},
p AS (SELECT chain_id, {_int('class')} AS label FROM current),
g AS (SELECT chain_id, count(*) AS n_pairs, count(*) FILTER (WHERE label = 1) AS n_contacts,
             count(*) FILTER (WHERE label IS NULL OR label NOT IN (0, 1)) AS n_invalid
      FROM p GROUP BY chain_id)
SELECT g.chain_id, c.code, n_pairs, n_contacts, n_invalid,
       CASE WHEN n_pairs - n_invalid > 0 THEN n_contacts / (n_pairs - n_invalid) END AS contact_share
FROM g LEFT JOIN chains c USING (chain_id)"""

CONTACT_RATE_BY_SEPARATION_SQL = f"""WITH {_CURRENT},
p AS (SELECT {_int('class')} AS label, {_int('separation')} AS s FROM current)
SELECT CASE WHEN s < 6 THEN 'other' WHEN s < 12 THEN 'short' WHEN s < 24 THEN 'medium' ELSE 'long' END AS band,
       count(*) AS n_pairs, count(*) FILTER (WHERE label = 1) AS n_contacts,
       count(*) FILTER (WHERE label = 1) / count(*) AS contact_share
FROM p WHERE label IN (0, 1) AND s IS NOT NULL GROUP BY 1"""

EXACT_DUPLICATE_ROWS_SQL = """SELECT pair_id, loaded_at, count(*) AS copies
FROM pair_rows GROUP BY pair_id, loaded_at HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(computed_at) > 86400000000) AS n_late,
       max((epoch_us(loaded_at) - epoch_us(computed_at)) / 3600000000.0) AS max_delay_hours,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(computed_at) > 86400000000) / count(*) AS late_share
FROM pair_rows GROUP BY 1"""

CHAINS_WITHOUT_PAIRS_SQL = """SELECT chain_id, code, length FROM chains
WHERE chain_id NOT IN (SELECT DISTINCT chain_id FROM pair_rows WHERE chain_id IS NOT NULL)"""

ORPHAN_REFERENCES_SQL = """SELECT DISTINCT 'pair_chain' AS kind, pair_id AS from_id, chain_id AS missing_id
FROM pair_rows WHERE chain_id NOT IN (SELECT chain_id FROM chains)
UNION ALL
SELECT 'score_pair', score_id, pair_id FROM submitted_scores
WHERE pair_id NOT IN (SELECT pair_id FROM pair_rows)"""

CHAIN_CONSISTENCY_SQL = """WITH c AS (
  SELECT chain_id, length AS declared, upper(trim(sequence, ' \t\r\n')) AS clean, sequence FROM chains
), k AS (
  SELECT chain_id, CAST(declared AS INTEGER) AS declared, CAST(length(clean) AS INTEGER) AS seq_length,
         CAST(length(regexp_replace(clean, '[ACDEFGHIKLMNPQRSTVWY]', '', 'g')) AS INTEGER) AS n_unknown,
         regexp_matches(sequence, '[a-z]') AS had_lower,
         sequence <> trim(sequence, ' \t\r\n') AS had_space
  FROM c
)
SELECT * FROM k WHERE seq_length <> declared OR n_unknown > 0 OR had_lower OR had_space"""

PAIR_BOUNDS_CHECK_SQL = f"""WITH {_CURRENT},
j AS (
  SELECT p.pair_id, p.chain_id, p.res_i, p.res_j, {_int('p.separation')} AS s,
         c.chain_id IS NOT NULL AS known, length(upper(trim(c.sequence, ' \t\r\n'))) AS len
  FROM current p LEFT JOIN chains c USING (chain_id)
), q AS (
  SELECT pair_id, chain_id, res_i, res_j,
         CASE WHEN NOT known THEN 'unknown_chain'
              WHEN res_i < 1 OR res_j > len THEN 'out_of_chain'
              WHEN s IS NOT NULL AND s <> res_j - res_i THEN 'separation_mismatch' END AS problem
  FROM j
)
SELECT * FROM q WHERE problem IS NOT NULL"""

_LATEST = """latest AS (
  SELECT lower(trim(predictor, ' \t\r\n')) AS predictor, pair_id, score_id, score, submitted_at
  FROM submitted_scores
  QUALIFY row_number() OVER (PARTITION BY lower(trim(predictor, ' \t\r\n')), pair_id
                             ORDER BY submitted_at DESC, score_id DESC) = 1
)"""

LATEST_SUBMISSIONS_SQL = f"WITH {_LATEST} SELECT * FROM latest"

_SCORED = f"""{_CURRENT}, {_LATEST},
labels AS (SELECT pair_id, {_int('class')} AS label FROM current),
scored AS (
  SELECT l.predictor, l.score, b.label FROM latest l JOIN labels b USING (pair_id)
  WHERE l.score IS NOT NULL AND b.label IN (0, 1)
)"""

ROC_AUC_BY_PREDICTOR_SQL = f"""WITH {_SCORED},
by_score AS (
  SELECT predictor, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY predictor, score
),
cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY predictor ORDER BY score
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM by_score
)
SELECT predictor, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY predictor"""

CONFUSION_BY_PREDICTOR_SQL = f"""WITH {_SCORED},
p AS (SELECT predictor, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS pred FROM scored),
c AS (
  SELECT predictor, count(*) FILTER (WHERE pred = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE pred = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE pred = 0 AND label = 0) AS tn,
         count(*) FILTER (WHERE pred = 0 AND label = 1) AS fn
  FROM p GROUP BY predictor
)
SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS tpr, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS tnr
FROM c"""

ACCURACY_BY_PREDICTOR_SQL = f"""WITH {_SCORED}
SELECT predictor, count(*) AS n_scored,
       avg(CAST((CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label AS DOUBLE)) AS accuracy,
       1 - avg(CAST((CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label AS DOUBLE)) AS error
FROM scored GROUP BY predictor"""

PREVIEW_LOWEST_PAIRS_SQL = """SELECT DISTINCT pair_id, loaded_at, chain_id, class FROM pair_rows
ORDER BY pair_id, loaded_at LIMIT 20"""


def _feature_profile() -> str:
    parts = []
    for i, c in enumerate(_FEATURES):
        expr = _real(c) if i < 2 else _int(c)
        parts.append(f"""SELECT {i} AS position, '{c}' AS feature, count(*) AS n_rows,
  count(*) - count(v) AS n_invalid, min(v) AS min, max(v) AS max, avg(v) AS mean,
  CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev
FROM (SELECT CAST({expr} AS DOUBLE) AS v FROM current)""")
    return f"WITH {_CURRENT}\n" + "\nUNION ALL\n".join(parts)


FEATURE_PROFILE_SQL = _feature_profile()

# Header fields in file order, with the kind each field is parsed by.
_FIELD_KINDS = [
    ("separation", "int"), ("aa_freq_global_y", "real"), ("aa_freq_global_w", "real"),
    ("predsa_freq_global_0", "real"), ("predss_freq_global_h", "real"), ("propensity", "real"),
    ("pssm_r1_m1_d", "int"), ("pssm_r1_0_l", "int"), ("pssm_r1_4_n", "int"), ("pssm_r1_4_a", "int"),
    ("pssm_central_m1_v", "int"), ("pssm_central_2_k", "int"), ("pssm_r2_1_g", "int"),
    ("predss_r1_0", "set"), ("predcn_central_0", "int"), ("class", "int"),
]


def _invalid_cells() -> str:
    parts = []
    for i, (c, kind) in enumerate(_FIELD_KINDS):
        if kind == "set":
            ok = f"trim({c}, ' \t') IN ('H', 'E', 'C')"
        else:
            ok = f"({_real(c) if kind == 'real' else _int(c)}) IS NOT NULL"
        blank = f"({c} IS NOT NULL AND trim({c}, ' \t') = '')"
        parts.append(f"""SELECT {i} AS position, '{c}' AS column_name,
  count(*) FILTER (WHERE {c} IS NULL) AS n_null,
  count(*) FILTER (WHERE {blank}) AS n_blank,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {blank} AND NOT coalesce({ok}, false)) AS n_not_number,
  count(*) FILTER (WHERE coalesce({ok}, false)) AS n_ok
FROM pair_rows""")
    return "\nUNION ALL\n".join(parts)


INVALID_CELLS_BY_COLUMN_SQL = _invalid_cells()

AA_FREQ_CONSISTENCY_SQL = f"""WITH {_CURRENT},
c AS (SELECT chain_id, upper(trim(sequence, ' \t\r\n')) AS clean FROM chains),
e AS (SELECT chain_id, CASE WHEN length(clean) > 0
                           THEN (length(clean) - length(replace(clean, 'Y', ''))) / length(clean) END AS expected
      FROM c),
p AS (SELECT chain_id, CAST({_real('aa_freq_global_y')} AS DOUBLE) AS y FROM current)
SELECT p.chain_id, count(*) AS n_checked,
       count(*) FILTER (WHERE coalesce(abs(y - expected) > 0.00001, true)) AS n_mismatch, any_value(expected) AS expected
FROM p JOIN e USING (chain_id) WHERE y IS NOT NULL GROUP BY p.chain_id"""


STREAM_CLASS_COUNTS_SQL = f"""WITH o AS (
  SELECT CASE {_int('class')} WHEN 0 THEN '0' WHEN 1 THEN '1' ELSE 'invalid' END AS outcome FROM pair_rows
), k AS (SELECT * FROM (VALUES ('0'), ('1'), ('invalid')) AS t(outcome))
SELECT k.outcome, count(o.outcome) AS n_rows FROM k LEFT JOIN o USING (outcome) GROUP BY k.outcome"""

STREAM_HOURLY_LOADS_SQL = """SELECT make_timestamp(epoch_us(loaded_at) // 3600000000 * 3600000000) AS window_start,
       count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(computed_at) > 86400000000) AS n_late
FROM pair_rows GROUP BY 1"""

_RANGES = "ranges AS (SELECT " + ", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(6)) + " FROM rows)"
_SCALED = "scaled AS (SELECT pair_id, label, u, " + ", ".join(
    f"CASE WHEN r.hi{i} = r.lo{i} THEN 0.5 ELSE (x{i} - r.lo{i}) / (r.hi{i} - r.lo{i}) END AS z{i}"
    for i in range(6)) + " FROM rows, ranges r)"

MINMAX_SCALED_ROWS_SQL = f"""WITH {_CURRENT}, {_TYPED}, {_RANGES}, {_SCALED}
SELECT pair_id, label, [z0, z1, z2, z3, z4, z5] AS scaled FROM scaled"""

NAIVE_BAYES_MODEL_SQL = f"""WITH {_CURRENT}, {_TYPED}, {_RANGES}, {_SCALED},
train AS (SELECT * FROM scaled WHERE u < 0.6),
classes AS (SELECT * FROM (VALUES (0), (1)) AS c(label)),
stats AS (
  SELECT c.label, count(t.pair_id) AS n_c, {", ".join(f"coalesce(sum(t.z{i}), 0) AS t{i}" for i in range(6))}
  FROM classes c LEFT JOIN train t ON t.label = c.label GROUP BY c.label
),
f AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(_FEATURES))}) AS f(position, feature))
SELECT s.label, f.feature, f.position, s.n_c AS n_class,
       ln((s.n_c + 1.0) / ((SELECT count(*) FROM train) + 2.0)) AS log_prior,
       ln((CASE f.position {" ".join(f"WHEN {i} THEN t{i}" for i in range(6))} END + 1.0)
          / ({" + ".join(f"t{i}" for i in range(6))} + 6.0)) AS log_theta
FROM stats s, f"""


def _histograms() -> str:
    parts = []
    for i, c in enumerate(_FEATURES):
        parts.append(f"""SELECT '{c}' AS feature, b.bin, r.lo{i} + b.bin * (r.hi{i} - r.lo{i}) / 32 AS lower,
  r.lo{i} + (b.bin + 1) * (r.hi{i} - r.lo{i}) / 32 AS upper,
  (SELECT count(*) FROM rows x WHERE CASE WHEN r.hi{i} = r.lo{i} THEN 0
     ELSE least(floor((x.x{i} - r.lo{i}) / ((r.hi{i} - r.lo{i}) / 32)), 31) END = b.bin) AS n_rows
FROM ranges r, bins b""")
    return (f"WITH {_CURRENT}, {_TYPED}, {_RANGES}, bins AS (SELECT range AS bin FROM range(32))\n"
            + "\nUNION ALL\n".join(parts))


FEATURE_HISTOGRAMS_SQL = _histograms()


def _correlation() -> str:
    parts = []
    for i, c in enumerate(_FEATURES):
        parts.append(f"""SELECT {i} AS position, '{c}' AS feature,
  CASE WHEN stddev_pop(x{i}) > 0 AND stddev_pop(label) > 0 THEN corr(x{i}, label) END AS pearson,
  avg(x{i}) FILTER (WHERE label = 1) AS mean_pos, avg(x{i}) FILTER (WHERE label = 0) AS mean_neg
FROM rows""")
    return f"WITH {_CURRENT}, {_TYPED}\n" + "\nUNION ALL\n".join(parts)


FEATURE_LABEL_CORRELATION_SQL = _correlation()

ROC_CURVE_POINTS_SQL = f"""WITH {_SCORED},
by_score AS (
  SELECT predictor, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY predictor, score
),
cum AS (
  SELECT predictor, score,
         sum(pos) OVER (PARTITION BY predictor ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(neg) OVER (PARTITION BY predictor ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
         sum(pos) OVER (PARTITION BY predictor) AS p, sum(neg) OVER (PARTITION BY predictor) AS n
  FROM by_score
)
SELECT predictor, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN p > 0 THEN tp / p END AS tpr, CASE WHEN n > 0 THEN fp / n END AS fpr
FROM cum"""

PREDICTOR_LEADERBOARD_SQL = f"""WITH auc AS ({ROC_AUC_BY_PREDICTOR_SQL}),
acc AS ({ACCURACY_BY_PREDICTOR_SQL}),
n AS (WITH {_CURRENT} SELECT count(*) AS n FROM current WHERE {_int('class')} IN (0, 1))
SELECT auc.predictor, CAST(rank() OVER (ORDER BY auc.auc DESC NULLS LAST) AS INTEGER) AS rank, auc.auc,
       acc.accuracy, acc.n_scored / (SELECT n FROM n) AS coverage, acc.n_scored
FROM auc JOIN acc USING (predictor)"""

# Feature and class columns of a pair record, in header order.
_TEXT = [c for c, _ in _FIELD_KINDS]

REDELIVERY_CHANGES_SQL = f"""WITH d AS (SELECT DISTINCT * FROM pair_rows),
e AS (
  SELECT pair_id, count(DISTINCT loaded_at) AS n_versions, min(loaded_at) AS first_loaded_at,
         max(loaded_at) AS last_loaded_at
  FROM d GROUP BY pair_id HAVING count(DISTINCT loaded_at) >= 2
),
f AS (SELECT d.* FROM d JOIN e ON d.pair_id = e.pair_id AND d.loaded_at = e.first_loaded_at),
l AS (SELECT d.* FROM d JOIN e ON d.pair_id = e.pair_id AND d.loaded_at = e.last_loaded_at),
c AS (
  SELECT e.*, list_filter([{", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in _TEXT)}],
                          lambda x: x IS NOT NULL) AS changed
  FROM e JOIN f USING (pair_id) JOIN l USING (pair_id)
)
SELECT pair_id, n_versions, first_loaded_at, last_loaded_at, changed, list_contains(changed, 'class') AS class_changed
FROM c"""


def _validate() -> str:
    kinds = {"separation": ("int", 6, 29999), "predcn_central_0": ("int", 0, 3), "propensity": ("real", -3, 3)}
    cells = []
    for c, kind in _FIELD_KINDS:
        t = f"trim({c}, ' \t')"
        if kind == "set":
            items = "('0', '1')" if c == "class" else "('H', 'E', 'C')"
            rule = f"WHEN {t} NOT IN {items} THEN 'not_in_set'"
        elif c == "class":
            rule = f"WHEN {t} NOT IN ('0', '1') THEN 'not_in_set'"
        else:
            k, lo, hi = kinds.get(c, (kind, -13, 13) if kind == "int" else (kind, 0.0, 1.0))
            v = f"CAST({_int(c) if k == 'int' else _real(c)} AS DOUBLE)"
            rule = f"WHEN {v} IS NULL THEN 'not_number' WHEN {v} < {lo} OR {v} > {hi} THEN 'out_of_range'"
        cells.append(f"""SELECT pair_id, loaded_at, '{c}' AS column_name, {c} AS raw,
  CASE WHEN {c} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' {rule} END AS reason FROM d""")
    return ("WITH d AS (SELECT DISTINCT * FROM pair_rows), cells AS (\n" + "\nUNION ALL\n".join(cells)
            + ")\nSELECT * FROM cells WHERE reason IS NOT NULL")


VALIDATE_PAIR_ROWS_SQL = _validate()

DAILY_UPSERT_LOG_SQL = """WITH d AS (
  SELECT DISTINCT pair_id, loaded_at, CAST(timezone('UTC', loaded_at) AS DATE) AS load_day FROM pair_rows
), a AS (
  SELECT *, CASE WHEN lag(loaded_at) OVER (PARTITION BY pair_id ORDER BY loaded_at) IS NULL THEN 'insert'
                 ELSE 'update' END AS action
  FROM d
), g AS (
  SELECT load_day, count(*) FILTER (WHERE action = 'insert') AS n_inserted,
         count(*) FILTER (WHERE action = 'update') AS n_updated, 0 AS n_unchanged
  FROM a GROUP BY load_day
)
SELECT load_day, n_inserted, n_updated, CAST(n_unchanged AS BIGINT) AS n_unchanged,
       CAST(sum(n_inserted) OVER (ORDER BY load_day) AS BIGINT) AS n_pairs
FROM g"""


HEADER_FIELD_NAMES_SQL = """WITH a AS (SELECT line_no, text FROM header_lines WHERE starts_with(text, '@attribute ')),
b AS (SELECT row_number() OVER (ORDER BY line_no) - 1 AS position, string_split(text, ' ') AS tok, text FROM a)
SELECT CAST(position AS INTEGER) AS position, tok[2] AS name,
       CASE WHEN tok[3] IN ('integer', 'real') THEN tok[3] ELSE 'nominal' END AS kind,
       CASE WHEN tok[3] IN ('integer', 'real')
            THEN TRY_CAST(trim(regexp_extract(text, '\\[([^,\\]]*),', 1)) AS DOUBLE) END AS lo,
       CASE WHEN tok[3] IN ('integer', 'real')
            THEN TRY_CAST(trim(regexp_extract(text, ',([^\\]]*)\\]', 1)) AS DOUBLE) END AS hi,
       CASE WHEN tok[3] NOT IN ('integer', 'real')
            THEN list_transform(string_split(regexp_extract(text, '\\{(.*)\\}', 1), ','), lambda x: trim(x)) END AS items
FROM b"""

WIDE_LINE_WIDTH_CHECK_SQL = """WITH l AS (
  SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM wide_lines
), c AS (
  SELECT *, CASE WHEN t = '' THEN 0 ELSE len(string_split(regexp_replace(t, '"[^"]*"', '', 'g'), ',')) END AS n
  FROM l
), names AS (
  SELECT string_agg(split_part(text, ' ', 2), ',' ORDER BY line_no) AS joined, count(*) AS width
  FROM header_lines WHERE starts_with(text, '@attribute ')
), p AS (
  SELECT line_id, file_name, line_no, CAST(n AS INTEGER) AS n_fields,
         CASE WHEN t = '' THEN 'empty' WHEN starts_with(t, '@') THEN 'marker'
              WHEN t = (SELECT joined FROM names) THEN 'names'
              WHEN n < (SELECT width FROM names) THEN 'short' WHEN n > (SELECT width FROM names) THEN 'long' END
           AS problem
  FROM c
)
SELECT * FROM p WHERE problem IS NOT NULL"""


def _category_maps() -> str:
    numeric = [(c, k) for c, k in _FIELD_KINDS if k in ("int", "real") and c != "class"]
    values = "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, CAST({_real(c) if k == 'real' else _int(c)} AS DOUBLE) AS value FROM current"
        for c, k in numeric)
    return f"""WITH {_CURRENT},
v AS ({values}),
d AS (SELECT DISTINCT feature, value FROM v WHERE value IS NOT NULL),
k AS (SELECT feature FROM d GROUP BY feature HAVING count(*) <= 4)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0, value) - 1 AS INTEGER) AS category
FROM d WHERE feature IN (SELECT feature FROM k)"""


CATEGORICAL_FEATURE_MAPS_SQL = _category_maps()

# Delivery lines split at commas outside double quotes; a wholly quoted field
# loses its quotes, an empty field is null, missing fields are null.
_NAMED = """named AS (
  SELECT line_id, file_name, line_no,
         list_transform(regexp_extract_all(t || ',', '("[^"]*"|[^,]*),', 1),
                        lambda x: CASE WHEN x = '' THEN NULL
                                       WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                       THEN substr(x, 2, len(x) - 2) ELSE x END) AS v
  FROM (SELECT line_id, file_name, line_no, regexp_replace(line, '\\r$', '') AS t FROM wide_lines)
  WHERE t <> ''
), fields AS (
  SELECT line_id, file_name, line_no, """ + ", ".join(f"v[{i + 1}] AS {c}" for i, (c, _) in enumerate(_FIELD_KINDS)) + """
  FROM named
)"""

NAMED_WIDE_ROWS_SQL = f"WITH {_NAMED} SELECT * FROM fields"

PREPARE_NARROW_CSV_SQL = f"""WITH {_NAMED}
SELECT line_id, {", ".join(_FEATURES)}, class FROM fields"""


def _typed_lines() -> str:
    parts, bad = [], []
    for c, kind in _FIELD_KINDS:
        if kind == "set":
            expr = f"CASE WHEN trim({c}, ' \t') IN ('H', 'E', 'C') THEN trim({c}, ' \t') END"
        elif kind == "real":
            expr = _real(c)
        else:
            expr = _int(c)
        parts.append(f"{expr} AS {c}")
        bad.append(f"CAST({c} IS NOT NULL AND ({expr}) IS NULL AS INTEGER)")
    return (f"WITH {_NAMED}\nSELECT line_id, " + ", ".join(parts) + ",\n  CAST(" + " + ".join(bad)
            + " AS INTEGER) AS n_bad\nFROM fields")


TYPED_WIDE_ROWS_SQL = _typed_lines()


def _score_lines() -> str:
    typed = ", ".join(f"CAST({_real(c) if i < 2 else _int(c)} AS DOUBLE) AS x{i}" for i, c in enumerate(_FEATURES))
    ranges = ", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(6))
    scaled = ", ".join(
        f"CASE WHEN r.hi{i} = r.lo{i} THEN 0.5 ELSE (x{i} - r.lo{i}) / (r.hi{i} - r.lo{i}) END AS z{i}"
        for i in range(6))
    total = " + ".join(f"t{i}" for i in range(6))
    thetas = ", ".join(f"ln((t{i} + 1.0) / ({total} + 6.0)) AS th{i}" for i in range(6))
    raw = " + ".join(f"m.th{i} * z{i}" for i in range(6))
    return f"""WITH {_CURRENT}, {_TYPED}, {_NAMED},
ranges AS (SELECT {ranges} FROM rows),
train AS (SELECT label, {scaled} FROM rows, ranges r WHERE u < 0.6),
classes AS (SELECT * FROM (VALUES (0), (1)) AS c(label)),
stats AS (
  SELECT c.label, count(t.label) AS n_c, {", ".join(f"coalesce(sum(t.z{i}), 0) AS t{i}" for i in range(6))}
  FROM classes c LEFT JOIN train t ON t.label = c.label GROUP BY c.label
),
model AS (SELECT label, ln((n_c + 1.0) / ((SELECT count(*) FROM train) + 2.0)) AS prior, {thetas} FROM stats),
lines AS (SELECT line_id, {typed}, {_int('class')} AS label FROM fields),
kept AS (SELECT * FROM lines WHERE label IN (0, 1) AND {" AND ".join(f"x{i} IS NOT NULL" for i in range(6))}),
scaled AS (SELECT line_id, label, {scaled} FROM kept, ranges r),
raws AS (
  SELECT z.line_id, any_value(z.label) AS label,
         max(m.prior + {raw}) FILTER (WHERE m.label = 0) AS raw_0,
         max(m.prior + {raw}) FILTER (WHERE m.label = 1) AS raw_1
  FROM scaled z, model m GROUP BY z.line_id
)
SELECT line_id, label, exp(raw_1) / (exp(raw_0) + exp(raw_1)) AS probability,
       CASE WHEN raw_0 >= raw_1 THEN 0 ELSE 1 END AS prediction
FROM raws"""


SCORE_NEW_DELIVERY_SQL = _score_lines()

NARROW_CSV_ROUNDTRIP_SQL = f"""WITH {_NAMED}
SELECT count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatched FROM fields"""

PREPARE_NARROW_FILES_SQL = f"""WITH {_NAMED}
SELECT {", ".join(_FEATURES)}, class FROM fields"""

APPROX_HEAVY_CHAINS_SQL = """WITH t AS (SELECT count(*) AS n FROM pair_rows)
SELECT chain_id, count(*) AS n_rows, count(*) / any_value(t.n) AS share
FROM pair_rows, t GROUP BY chain_id HAVING count(*) >= 0.02 * any_value(t.n)"""


def _score_stream() -> str:
    typed = ", ".join(f"CAST({_real(c) if i < 2 else _int(c)} AS DOUBLE) AS x{i}" for i, c in enumerate(_FEATURES))
    ranges = ", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(6))
    scaled = ", ".join(
        f"CASE WHEN r.hi{i} = r.lo{i} THEN 0.5 ELSE (x{i} - r.lo{i}) / (r.hi{i} - r.lo{i}) END AS z{i}"
        for i in range(6))
    total = " + ".join(f"t{i}" for i in range(6))
    thetas = ", ".join(f"ln((t{i} + 1.0) / ({total} + 6.0)) AS th{i}" for i in range(6))
    raw = " + ".join(f"m.th{i} * z{i}" for i in range(6))
    ok = " AND ".join(f"x{i} IS NOT NULL" for i in range(6))
    return f"""WITH {_CURRENT}, {_TYPED},
ranges AS (SELECT {ranges} FROM rows),
train AS (SELECT label, {scaled} FROM rows, ranges r WHERE u < 0.6),
classes AS (SELECT * FROM (VALUES (0), (1)) AS c(label)),
stats AS (
  SELECT c.label, count(t.label) AS n_c, {", ".join(f"coalesce(sum(t.z{i}), 0) AS t{i}" for i in range(6))}
  FROM classes c LEFT JOIN train t ON t.label = c.label GROUP BY c.label
),
model AS (SELECT label, ln((n_c + 1.0) / ((SELECT count(*) FROM train) + 2.0)) AS prior, {thetas} FROM stats),
deliveries AS (SELECT DISTINCT pair_id, loaded_at, {typed} FROM pair_rows),
scaled AS (SELECT pair_id, loaded_at, {ok} AS ok, {scaled} FROM deliveries, ranges r),
raws AS (
  SELECT z.pair_id, z.loaded_at, any_value(z.ok) AS ok,
         max(m.prior + {raw}) FILTER (WHERE m.label = 0) AS raw_0,
         max(m.prior + {raw}) FILTER (WHERE m.label = 1) AS raw_1
  FROM scaled z, model m GROUP BY z.pair_id, z.loaded_at
)
SELECT pair_id, loaded_at,
       CASE WHEN ok THEN exp(raw_1) / (exp(raw_0) + exp(raw_1)) END AS probability,
       CASE WHEN ok THEN (CASE WHEN raw_0 >= raw_1 THEN 0 ELSE 1 END) END AS prediction
FROM raws"""


STREAM_SCORE_PAIRS_SQL = _score_stream()

# The six features and the class of any table with their raw text.
_VALUES = ", ".join(f"CAST({_real(c) if i < 2 else _int(c)} AS DOUBLE) AS x{i}" for i, c in enumerate(_FEATURES)) + (
    f", {_int('class')} AS label")
_USABLE = " AND ".join(f"x{i} IS NOT NULL" for i in range(6)) + " AND label IN (0, 1)"


def _bayes_by(group: str) -> str:
    """CTEs from ``train`` and ``test`` (``group``, x0..x5, label) to ``scored``: smoothing 1, ranges from ``ranges``."""
    z = lambda t: ", ".join(f"CASE WHEN r.hi{i} = r.lo{i} THEN 0.5 ELSE ({t}.x{i} - r.lo{i}) / (r.hi{i} - r.lo{i}) END AS z{i}"
                            for i in range(6))
    total = " + ".join(f"t{i}" for i in range(6))
    raw = lambda m: f"{m}.prior + " + " + ".join(f"{m}.th{i} * z{i}" for i in range(6))
    return f"""stats AS (
  SELECT g.{group}, c.label, count(t.label) AS n_c, {", ".join(f"coalesce(sum(t.z{i}), 0) AS t{i}" for i in range(6))}
  FROM ranges g CROSS JOIN (VALUES (0), (1)) c(label)
  LEFT JOIN (SELECT t.{group}, t.label, {z("t")} FROM train t JOIN ranges r USING ({group})) t
    ON t.{group} = g.{group} AND t.label = c.label
  GROUP BY ALL
),
model AS (
  SELECT {group}, label, ln((n_c + 1.0) / (sum(n_c) OVER (PARTITION BY {group}) + 2.0)) AS prior,
         {", ".join(f"ln((t{i} + 1.0) / ({total} + 6.0)) AS th{i}" for i in range(6))}
  FROM stats
),
raws AS (
  SELECT t.{group}, t.label, {raw("a")} AS raw_0, {raw("b")} AS raw_1
  FROM (SELECT t.{group}, t.label, {z("t")} FROM test t JOIN ranges r USING ({group})) t
  JOIN model a ON a.{group} = t.{group} AND a.label = 0 JOIN model b ON b.{group} = t.{group} AND b.label = 1
),
scored AS (
  SELECT {group}, label, raw_0 < raw_1 AS positive, exp(raw_1 - greatest(raw_0, raw_1))
         / (exp(raw_0 - greatest(raw_0, raw_1)) + exp(raw_1 - greatest(raw_0, raw_1))) AS score FROM raws
),
right_share AS (SELECT {group}, avg(CAST(CAST(positive AS INTEGER) = label AS DOUBLE)) AS accuracy FROM scored GROUP BY {group})"""


def _auc_by(group: str, rows: str = "scored") -> str:
    """CTE ``areas`` (``group``, auc) from rows of ``group``, ``score`` and ``label``."""
    return f"""by_score AS (
  SELECT {group}, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM {rows} GROUP BY ALL
),
below AS (SELECT *, sum(neg) OVER (PARTITION BY {group} ORDER BY score) - neg AS lower FROM by_score),
areas AS (SELECT {group}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                               THEN sum(pos * (lower + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
          FROM below GROUP BY {group})"""


TRAIN_FROM_PREPARED_CSV_SQL = f"""WITH {_NAMED},
lines AS (SELECT 1 AS run, {_VALUES}, concat_ws(',', {", ".join(_FEATURES)}, class) AS text FROM fields),
usable AS (SELECT *, ('0x' || substr(md5('1234:' || text), 1, 8))::BIGINT / 4294967296.0 AS u FROM lines WHERE {_USABLE}),
ranges AS (SELECT run, {", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(6))} FROM usable GROUP BY run),
train AS (SELECT * FROM usable WHERE u < 0.6), test AS (SELECT * FROM usable WHERE u >= 0.6),
{_bayes_by("run")}, {_auc_by("run")}
SELECT (SELECT count(*) FROM lines) AS n_read, (SELECT count(*) FROM lines) - (SELECT count(*) FROM usable) AS n_invalid,
       (SELECT count(*) FROM train) AS n_train, (SELECT count(*) FROM test) AS n_test,
       (SELECT accuracy FROM right_share) AS accuracy, 1 - (SELECT accuracy FROM right_share) AS error,
       (SELECT auc FROM areas) AS auc"""

MONTHLY_MODEL_RELEASES_SQL = f"""WITH d AS (
  SELECT pair_id, loaded_at, CAST(date_trunc('month', timezone('UTC', loaded_at)) AS DATE) AS loaded, {_VALUES}
  FROM (SELECT DISTINCT * FROM pair_rows)
),
months AS (SELECT DISTINCT loaded AS month FROM d WHERE loaded > (SELECT min(loaded) FROM d)),
known AS (
  SELECT m.month, d.* FROM months m JOIN d ON d.loaded < m.month
  QUALIFY row_number() OVER (PARTITION BY m.month, pair_id ORDER BY loaded_at DESC) = 1
),
train AS (SELECT * FROM known WHERE {_USABLE}),
fresh AS (
  SELECT loaded AS month, * FROM d
  QUALIFY row_number() OVER (PARTITION BY pair_id, loaded ORDER BY loaded_at DESC) = 1
      AND loaded = min(loaded) OVER (PARTITION BY pair_id)
),
test AS (SELECT * FROM fresh WHERE {_USABLE}),
ranges AS (SELECT month, {", ".join(f"min(x{i}) AS lo{i}, max(x{i}) AS hi{i}" for i in range(6))} FROM train GROUP BY month),
{_bayes_by("month")}, {_auc_by("month")}
SELECT month, (SELECT count(*) FROM train t WHERE t.month = m.month) AS n_train,
       (SELECT count(*) FROM test t WHERE t.month = m.month) AS n_test, accuracy, auc
FROM months m LEFT JOIN right_share USING (month) LEFT JOIN areas USING (month)"""

_PLACED = f"""placed AS (SELECT pair_id, chain_id, res_j - res_i AS distance, {_int('class')} AS label FROM current)"""

TOP_CONTACTS_BY_CHAIN_SQL = f"""WITH {_CURRENT}, {_LATEST}, {_PLACED},
far AS (
  SELECT l.predictor, p.*, row_number() OVER (PARTITION BY predictor, chain_id ORDER BY score DESC, pair_id) AS place
  FROM latest l JOIN placed p USING (pair_id)
  WHERE l.score IS NOT NULL AND NOT isnan(l.score) AND p.label IN (0, 1) AND p.distance >= 24
)
SELECT predictor, chain_id, count(*) AS n_scored, count(*) FILTER (WHERE place <= 5) AS n_taken,
       count(*) FILTER (WHERE place <= 5 AND label = 1) AS n_contacts,
       count(*) FILTER (WHERE place <= 5 AND label = 1) / count(*) FILTER (WHERE place <= 5) AS precision, avg(label) AS base_rate
FROM far GROUP BY predictor, chain_id"""

CHAIN_CONTACT_MAP_DENSITY_SQL = f"""WITH {_CURRENT}, {_PLACED},
n AS (
  SELECT chain_id, count(*) FILTER (WHERE label = 1) AS n_contacts,
         count(*) FILTER (WHERE label = 1 AND distance >= 6 AND distance < 12) AS short,
         count(*) FILTER (WHERE label = 1 AND distance >= 12 AND distance < 24) AS medium,
         count(*) FILTER (WHERE label = 1 AND distance >= 24) AS long
  FROM placed WHERE label IN (0, 1) GROUP BY chain_id
),
c AS (
  SELECT *, nullif(seq_length, 0) AS len
  FROM n JOIN (SELECT chain_id, CAST(length(trim(sequence, ' \t\r\n')) AS INTEGER) AS seq_length FROM chains) USING (chain_id)
)
SELECT chain_id, seq_length, n_contacts, n_contacts / len AS contacts_per_residue, short / len AS short_per_residue,
       medium / len AS medium_per_residue, long / len AS long_per_residue,
       n_contacts / len / nullif((SELECT median(n_contacts / len) FROM c), 0) AS ratio_to_median
FROM c"""


def _drift() -> str:
    cells = lambda table, keep: "\nUNION ALL\n".join(
        f"SELECT {keep}'{c}' AS feature, CAST({_real(c) if i < 2 else _int(c)} AS DOUBLE) AS value FROM {table}"
        for i, c in enumerate(_FEATURES))
    return f"""WITH {_CURRENT}, {_NAMED}, sent AS ({cells("fields", "file_name, ")}), ref AS ({cells("current", "")}),
n AS (SELECT file_name, feature, count(value) AS n_values, count(*) - count(value) AS n_invalid FROM sent GROUP BY ALL),
at_value AS (SELECT DISTINCT feature, value FROM (SELECT feature, value FROM sent UNION ALL SELECT feature, value FROM ref) WHERE value IS NOT NULL),
r AS (
  SELECT a.feature, a.value, sum(count(b.value)) OVER (PARTITION BY a.feature ORDER BY a.value)
         / nullif(sum(count(b.value)) OVER (PARTITION BY a.feature), 0) AS share
  FROM at_value a LEFT JOIN ref b ON a.feature = b.feature AND a.value = b.value GROUP BY a.feature, a.value
),
f AS (
  SELECT k.file_name, a.feature, a.value, sum(count(b.value)) OVER (PARTITION BY k.file_name, a.feature ORDER BY a.value)
         / nullif(sum(count(b.value)) OVER (PARTITION BY k.file_name, a.feature), 0) AS share
  FROM (SELECT DISTINCT file_name FROM sent) k CROSS JOIN at_value a
  LEFT JOIN sent b ON b.file_name = k.file_name AND a.feature = b.feature AND a.value = b.value
  GROUP BY k.file_name, a.feature, a.value
)
SELECT n.*, (SELECT max(abs(f.share - r.share)) FROM f JOIN r USING (feature, value)
             WHERE f.file_name = n.file_name AND f.feature = n.feature) AS ks
FROM n"""


DELIVERY_DRIFT_SQL = _drift()

COMBINE_PREDICTORS_SQL = f"""WITH {_CURRENT}, {_LATEST},
labels AS (SELECT pair_id, {_int('class')} AS label FROM current),
s AS (
  SELECT l.predictor, l.pair_id, CASE WHEN b.label IN (0, 1) THEN b.label END AS label,
         1 + 10 * (rank() OVER (PARTITION BY predictor ORDER BY score) - 1) // count(*) OVER (PARTITION BY predictor) AS decile,
         ('0x' || substr(md5('1234:' || CAST(l.pair_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.6 AS low
  FROM latest l LEFT JOIN labels b USING (pair_id) WHERE score IS NOT NULL AND NOT isnan(score)
),
n AS (
  SELECT predictor, decile, count(*) FILTER (WHERE low AND label = 1) AS pos, count(*) FILTER (WHERE low AND label = 0) AS neg
  FROM s GROUP BY ALL
),
worths AS (
  SELECT predictor, decile, ln((pos + 1) / (sum(pos) OVER (PARTITION BY predictor) + 10)
                               / ((neg + 1) / (sum(neg) OVER (PARTITION BY predictor) + 10))) AS worth FROM n
),
prior AS (
  SELECT ln((count(DISTINCT pair_id) FILTER (WHERE label = 1) + 1) / (count(DISTINCT pair_id) FILTER (WHERE label = 0) + 1)) AS prior
  FROM s WHERE low
)
SELECT pair_id, CASE WHEN low AND label IS NOT NULL THEN 'train' ELSE 'test' END AS side, label, count(*) AS n_predictors,
       1 / (1 + exp(-((SELECT prior FROM prior) + sum(worth)))) AS probability
FROM s JOIN worths USING (predictor, decile) GROUP BY pair_id, low, label"""

PREDICTOR_CALIBRATION_SQL = f"""WITH {_SCORED},
d AS (
  SELECT *, 1 + 10 * (rank() OVER (PARTITION BY predictor ORDER BY score) - 1) // count(*) OVER (PARTITION BY predictor) AS decile
  FROM scored WHERE NOT isnan(score)
)
SELECT predictor, CAST(decile AS INTEGER) AS decile, count(*) AS n_scored, avg(score) AS mean_score, avg(label) AS contact_rate
FROM d GROUP BY ALL"""

MODEL_VERSUS_PREDICTORS_SQL = f"""WITH model AS ({NAIVE_BAYES_SCORES_SQL}), {_LATEST},
places AS (
  SELECT predictor, label,
         rank() OVER w_score + (count(*) OVER (PARTITION BY predictor, score) - 1) / 2 AS outside,
         rank() OVER w_model + (count(*) OVER (PARTITION BY predictor, probability) - 1) / 2 AS own
  FROM latest JOIN model USING (pair_id) WHERE score IS NOT NULL AND NOT isnan(score)
  WINDOW w_score AS (PARTITION BY predictor ORDER BY score), w_model AS (PARTITION BY predictor ORDER BY probability)
),
sums AS (
  SELECT predictor, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg,
         sum(outside) FILTER (WHERE label = 1) AS outside, sum(own) FILTER (WHERE label = 1) AS own
  FROM places GROUP BY predictor
)
SELECT predictor, n_pos, n_neg,
       CASE WHEN n_pos * n_neg > 0 THEN (outside - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) END AS predictor_auc,
       CASE WHEN n_pos * n_neg > 0 THEN (own - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) END AS model_auc
FROM sums"""

QUARANTINE_COUNTS_SQL = f"""WITH bad AS ({VALIDATE_PAIR_ROWS_SQL}),
n AS (SELECT (SELECT count(*) FROM (SELECT DISTINCT pair_id, loaded_at FROM pair_rows)) AS n_records,
             (SELECT count(*) FROM (SELECT DISTINCT pair_id, loaded_at FROM bad)) AS n_quarantined)
SELECT n_records, n_records - n_quarantined AS n_clean, n_quarantined, (SELECT count(*) FROM bad) AS n_bad_cells FROM n"""

# Query name -> SQL, for the queries whose result SQL states exactly.
BY_QUERY = {
    "current_pairs": CURRENT_PAIRS_SQL,
    "typed_samples": TYPED_SAMPLES_SQL,
    "keyed_split": KEYED_SPLIT_SQL,
    "labelled_vectors": LABELLED_VECTORS_SQL,
    "minmax_ranges": MINMAX_RANGES_SQL,
    "label_index": LABEL_INDEX_SQL,
    "naive_bayes_60_40": NAIVE_BAYES_60_40_SQL,
    "naive_bayes_70_30": NAIVE_BAYES_70_30_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "chains_without_pairs": CHAINS_WITHOUT_PAIRS_SQL,
    "orphan_references": ORPHAN_REFERENCES_SQL,
    "chain_consistency": CHAIN_CONSISTENCY_SQL,
    "pair_bounds_check": PAIR_BOUNDS_CHECK_SQL,
    "latest_submissions": LATEST_SUBMISSIONS_SQL,
    "roc_auc_by_predictor": ROC_AUC_BY_PREDICTOR_SQL,
    "confusion_by_predictor": CONFUSION_BY_PREDICTOR_SQL,
    "accuracy_by_predictor": ACCURACY_BY_PREDICTOR_SQL,
    "preview_lowest_pairs": PREVIEW_LOWEST_PAIRS_SQL,
    "invalid_cells_by_column": INVALID_CELLS_BY_COLUMN_SQL,
    "aa_freq_consistency": AA_FREQ_CONSISTENCY_SQL,
    "minmax_scaled_rows": MINMAX_SCALED_ROWS_SQL,
    "naive_bayes_model": NAIVE_BAYES_MODEL_SQL,
    "roc_curve_points": ROC_CURVE_POINTS_SQL,
    "predictor_leaderboard": PREDICTOR_LEADERBOARD_SQL,
    "redelivery_changes": REDELIVERY_CHANGES_SQL,
    "validate_pair_rows": VALIDATE_PAIR_ROWS_SQL,
    "daily_upsert_log": DAILY_UPSERT_LOG_SQL,
    "naive_bayes_train_scaler": NAIVE_BAYES_TRAIN_SCALER_SQL,
    "naive_bayes_scores": NAIVE_BAYES_SCORES_SQL,
    "categorical_feature_maps": CATEGORICAL_FEATURE_MAPS_SQL,
    "score_new_delivery": SCORE_NEW_DELIVERY_SQL,
    "train_from_prepared_csv": TRAIN_FROM_PREPARED_CSV_SQL,
    "monthly_model_releases": MONTHLY_MODEL_RELEASES_SQL,
    "top_contacts_by_chain": TOP_CONTACTS_BY_CHAIN_SQL,
    "chain_contact_map_density": CHAIN_CONTACT_MAP_DENSITY_SQL,
    "delivery_drift": DELIVERY_DRIFT_SQL,
    "combine_predictors": COMBINE_PREDICTORS_SQL,
    "predictor_calibration": PREDICTOR_CALIBRATION_SQL,
    "model_versus_predictors": MODEL_VERSUS_PREDICTORS_SQL,
    "quarantine_counts": QUARANTINE_COUNTS_SQL,
}
