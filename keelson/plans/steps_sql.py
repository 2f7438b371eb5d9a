"""Reference SQL (DuckDB dialect) for the deterministic step-log queries.

Plain windows over whole runs state the meaning; the Spark jobs compute the
same values with block-split plans.  ``_TRANSITIONS`` defines the shared
views: ``win`` (winning record per run step, with its reason), ``clean``
(valid winners), ``tr`` (transitions) and ``ep`` (episode summaries).
"""

# The first rule that a record breaks.
_REASON = """CASE
      WHEN reward IS NULL THEN 'reward'
      WHEN action IS NULL OR action < 0
           OR coalesce(action >= CASE env WHEN 'lake' THEN 4 WHEN 'pole' THEN 2 END, true)
        THEN 'action'
      WHEN env = 'lake' AND (state IS NULL OR state < 0 OR state > 15) THEN 'state'
      WHEN env = 'pole' AND (obs IS NULL OR len(obs) <> 4
                             OR len(list_filter(obs, lambda x: isnan(x))) > 0) THEN 'obs'
    END"""

_TRANSITIONS = """
WITH win AS (
  SELECT * EXCLUDE (info, reason), reason FROM (
    SELECT *, """ + _REASON + """ AS reason
    FROM step_log
    QUALIFY row_number() OVER (PARTITION BY run_id, t ORDER BY ingested_at DESC, step_id DESC) = 1)),
clean AS (SELECT * EXCLUDE (reason) FROM win WHERE reason IS NULL),
e AS (
  SELECT *,
    coalesce(sum(CASE WHEN done THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY t
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode,
    row_number() OVER (PARTITION BY run_id ORDER BY t) - 1 AS position,
    lead(t) OVER (PARTITION BY run_id ORDER BY t) AS nt,
    lead(state) OVER (PARTITION BY run_id ORDER BY t) AS ns,
    lead(obs) OVER (PARTITION BY run_id ORDER BY t) AS nobs
  FROM clean),
tr AS (
  SELECT run_id, t, env, policy_id, CAST(episode AS BIGINT) AS episode,
    CAST(row_number() OVER (PARTITION BY run_id, episode ORDER BY t) - 1 AS BIGINT) AS step,
    CAST(position AS BIGINT) AS position, state, obs, action, action_prob, reward,
    CASE WHEN env = 'lake' THEN CASE WHEN nt IS NULL THEN state ELSE ns END END AS next_state,
    CASE WHEN env = 'pole' THEN CASE WHEN nt IS NULL THEN obs ELSE nobs END END AS next_obs,
    done
  FROM e),
ep AS (
  SELECT run_id, episode, any_value(env) AS env, sum(reward) AS total_reward,
         count(*) AS steps, bool_or(done) AS finished, min(t) AS first_t, max(t) AS last_t
  FROM tr GROUP BY run_id, episode)
"""

STEP_LOG_INGEST = _TRANSITIONS + """
SELECT step_id, run_id, env, policy_id, t, state, obs, action, action_prob, reward, done,
       logged_at, ingested_at FROM clean"""

STEP_LOG_INVALID_ROWS = _TRANSITIONS + """
SELECT run_id, t, step_id, env, reason FROM win WHERE reason IS NOT NULL"""

BUILD_TRANSITIONS = _TRANSITIONS + """
SELECT run_id, t, env, policy_id, episode, step, state, obs, action, action_prob, reward,
       next_state, next_obs, done FROM tr"""

TRUNCATE_EPISODES = _TRANSITIONS + """
SELECT run_id, t, env, episode, step, reward, done FROM tr
WHERE step < CASE env WHEN 'lake' THEN 99 WHEN 'pole' THEN 999 END"""

EPISODE_SUMMARY = _TRANSITIONS + "SELECT * FROM ep"

MEAN_EPISODE_REWARD = _TRANSITIONS + """
SELECT run_id, any_value(env) AS env, count(*) AS episodes, sum(total_reward) AS total_reward,
       sum(total_reward) / count(*) AS mean_reward
FROM ep GROUP BY run_id"""

START_STATE_COUNTS = _TRANSITIONS + """
SELECT state, count(*) AS starts FROM tr WHERE env = 'lake' AND step = 0 GROUP BY state"""

REWARD_RESTATEMENT_REPORT = """
WITH records AS (
  SELECT *, CAST(timezone('UTC', logged_at) AS DATE) AS day, """ + _REASON + """ AS broken FROM step_log),
days AS (SELECT DISTINCT day FROM records WHERE day IS NOT NULL),
known AS (
  SELECT r.*, d.day AS as_of FROM days d JOIN records r
    ON epoch_us(r.ingested_at) < epoch_us(CAST(d.day AS TIMESTAMP)) + 86400000000
  QUALIFY row_number() OVER (PARTITION BY d.day, run_id, t ORDER BY ingested_at DESC, step_id DESC) = 1),
final AS (
  SELECT * FROM records
  QUALIFY row_number() OVER (PARTITION BY run_id, t ORDER BY ingested_at DESC, step_id DESC) = 1),
states AS (
  SELECT run_id, day, 1 AS f, reward AS fr, 0 AS l, 0.0 AS lr FROM known WHERE day = as_of AND broken IS NULL
  UNION ALL
  SELECT run_id, day, 0, 0.0, 1, reward FROM final WHERE day IS NOT NULL AND broken IS NULL)
SELECT run_id, day, CAST(sum(f) AS BIGINT) AS first_steps, sum(fr) AS first_reward,
       CAST(sum(l) AS BIGINT) AS final_steps, sum(lr) AS final_reward
FROM states GROUP BY run_id, day"""

LATE_ARRIVAL_REPORT = """
SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, count(*) AS records,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(logged_at) > 3600000000)
    AS late_records,
  count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(logged_at) > 3600000000)
    / count(*) AS late_share,
  max(epoch_us(ingested_at) - epoch_us(logged_at)) / 1e6 AS max_delay_seconds
FROM step_log GROUP BY 1"""

_BATCHES = """
, bt AS (
  SELECT run_id, episode // 5 AS block, count(*) AS episodes, sum(total_reward) AS total_reward,
         sum(total_reward) / count(*) AS mean_reward
  FROM ep GROUP BY run_id, episode // 5)
"""

EPISODE_BATCH_REWARD = _TRANSITIONS + _BATCHES + "SELECT * FROM bt"

FIRST_SOLVED_BATCH = _TRANSITIONS + _BATCHES + """
SELECT run_id, min(block) FILTER (WHERE mean_reward > 200) AS solved_block,
       arg_min(mean_reward, block) FILTER (WHERE mean_reward > 200) AS solved_mean
FROM bt GROUP BY run_id"""

EMA_BATCH_REWARD = _TRANSITIONS + _BATCHES + """
SELECT run_id, block,
  sum(CASE WHEN block = 0 THEN mean_reward ELSE 0.01 * mean_reward END
      * pow(0.99, -block)) OVER (PARTITION BY run_id ORDER BY block
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * pow(0.99, block) AS ema_reward
FROM bt"""

_RETURNS = """
, g AS (
  SELECT *, sum(reward * pow(0.99, step)) OVER (PARTITION BY run_id, episode ORDER BY step
            ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / pow(0.99, step)
            AS discounted_return
  FROM tr),
z AS (
  SELECT *, CASE WHEN stddev_pop(discounted_return) OVER (PARTITION BY run_id, episode) > 0
    THEN (discounted_return - avg(discounted_return) OVER (PARTITION BY run_id, episode))
         / stddev_pop(discounted_return) OVER (PARTITION BY run_id, episode)
    ELSE 0.0 END AS advantage
  FROM g)
"""

DISCOUNTED_RETURN = _TRANSITIONS + _RETURNS + """
SELECT run_id, t, episode, step, reward, discounted_return FROM g"""

STANDARDIZED_RETURNS = _TRANSITIONS + _RETURNS + """
SELECT run_id, t, episode, discounted_return, advantage FROM z"""

EPISODE_POLICY_LOSS = _TRANSITIONS + _RETURNS + """
SELECT run_id, episode, count(*) AS rows, -avg(ln(action_prob) * advantage) AS policy_loss
FROM z WHERE env = 'pole' AND action_prob IS NOT NULL GROUP BY run_id, episode"""

BEST_ROLLING_REWARD = _TRANSITIONS + """
, w AS (
  SELECT run_id, episode,
    sum(total_reward) OVER (PARTITION BY run_id ORDER BY episode
        ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s
  FROM ep)
SELECT run_id, max(s) AS best_sum, max(s) / 100 AS best_mean
FROM w WHERE episode >= 99 GROUP BY run_id"""

CUMULATIVE_SUCCESS = _TRANSITIONS + """
, c AS (
  SELECT run_id, episode,
    100.0 * sum(total_reward) OVER (PARTITION BY run_id ORDER BY episode
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (episode + 1) AS success_pct
  FROM ep)
SELECT * FROM c WHERE episode % 100 = 0"""

TRAILING_MEAN_REPORT = _TRANSITIONS + """
, c AS (
  SELECT run_id, episode,
    avg(total_reward) OVER (PARTITION BY run_id ORDER BY episode
        ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS mean_reward,
    avg(steps) OVER (PARTITION BY run_id ORDER BY episode
        ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS mean_steps,
    CAST(sum(steps) OVER (PARTITION BY run_id ORDER BY episode
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_steps
  FROM ep)
SELECT * FROM c WHERE episode > 0 AND episode % 100 = 0"""

STATE_ACTION_VISIT_COUNTS = _TRANSITIONS + """
SELECT state, action, count(*) AS visits,
       count(DISTINCT (run_id, episode)) AS episodes_with, avg(reward) AS mean_reward
FROM tr WHERE env = 'lake' GROUP BY state, action"""

EXPLORATION_SCHEDULE = _TRANSITIONS + """
SELECT run_id, episode, 1.0 / (episode // 50 + 10) AS rate FROM ep"""

ANNEAL_SCHEDULE = _TRANSITIONS + """
SELECT run_id, t, position,
  greatest(0.1, 1.0 - greatest(0, position - 50000 - 1) * (0.9 / 200000)) AS rate
FROM tr"""

ONE_HOT_STATES = _TRANSITIONS + """
SELECT run_id, t,
  list_transform(range(16), lambda i: CASE WHEN i = state THEN 1.0 ELSE 0.0 END)
    AS state_one_hot,
  list_transform(range(4), lambda i: CASE WHEN i = action THEN 1.0 ELSE 0.0 END)
    AS action_one_hot
FROM tr WHERE env = 'lake'"""

# Dense Q-values for every policy of action_values and every state 0-15 (absent cells are 0).
_QGRID = """
, qg AS (
  SELECT p.policy_id, s.state, a.action, coalesce(v.q, 0.0) AS q
  FROM (SELECT DISTINCT policy_id FROM action_values) p
  JOIN (SELECT range AS state FROM range(16)) s ON true
  JOIN (SELECT range AS action FROM range(4)) a ON true
  LEFT JOIN action_values v
    ON v.policy_id = p.policy_id AND v.state = s.state AND v.action = a.action),
qv AS (
  SELECT policy_id, CAST(state AS INTEGER) AS state,
         list(q ORDER BY action) AS q
  FROM qg GROUP BY policy_id, state),
greedy AS (
  SELECT policy_id, state,
         CAST(list_position(q, list_max(q)) - 1 AS INTEGER) AS greedy_action,
         list_max(q) AS greedy_q
  FROM qv)
"""

GREEDY_ACTIONS = "WITH x AS (SELECT 1)" + _QGRID + "SELECT * FROM greedy"

BOLTZMANN_PROBABILITIES = "WITH x AS (SELECT 1)" + _QGRID + """
SELECT policy_id, state,
  list_transform(q, lambda v: exp(v - list_max(q))
    / list_sum(list_transform(q, lambda u: exp(u - list_max(q))))) AS probs
FROM qv"""

_LAKE_Q = _TRANSITIONS + _QGRID + """
, lq AS (
  SELECT tr.*, qv.q, g.greedy_action, nq.q AS next_q
  FROM tr JOIN qv ON tr.policy_id = qv.policy_id AND tr.state = qv.state
  JOIN greedy g ON tr.policy_id = g.policy_id AND tr.state = g.state
  JOIN qv nq ON tr.policy_id = nq.policy_id AND tr.next_state = nq.state
  WHERE tr.env = 'lake')
"""

GREEDY_AGREEMENT = _LAKE_Q + """
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE action = greedy_action) AS greedy_rows,
       count(*) FILTER (WHERE action = greedy_action) / count(*) AS agreement
FROM lq GROUP BY run_id"""

TD_TARGETS = _LAKE_Q + """
SELECT run_id, t, policy_id, state, action, reward, next_state, done,
       q[action + 1] AS q_sa, reward + 0.99 * list_max(next_q) AS td_target
FROM lq"""

SQUARED_TD_LOSS = _LAKE_Q + """
SELECT run_id, count(*) AS rows,
       sum(pow(reward + 0.99 * list_max(next_q) - q[action + 1], 2)) AS td_loss
FROM lq GROUP BY run_id"""

LOGGED_ACTION_LOG_LOSS = _LAKE_Q + """
SELECT run_id, count(*) AS rows,
  avg(list_max(q) + ln(list_sum(list_transform(q, lambda v: exp(v - list_max(q)))))
      - q[action + 1]) AS log_loss
FROM lq GROUP BY run_id"""

REPLAY_LAST_N = _TRANSITIONS + """
SELECT run_id, t, state, obs, action, reward, next_state, next_obs, done FROM tr
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY t DESC) <= 10000"""

IMPORTANCE_WEIGHTED_RETURN = _TRANSITIONS + _QGRID + """
, elig AS (
  SELECT ep.run_id, ep.episode, ep.total_reward
  FROM ep JOIN (SELECT run_id, episode, count(*) AS n, count(action_prob) AS np,
                       exp(sum(-ln(action_prob))) AS w
                FROM tr WHERE env = 'lake' GROUP BY run_id, episode) x
    ON ep.run_id = x.run_id AND ep.episode = x.episode
  WHERE ep.finished AND ep.env = 'lake' AND x.n = x.np),
ew AS (
  SELECT e.run_id, e.episode, e.total_reward,
         exp(sum(-ln(tr.action_prob))) AS w, count(*) AS n
  FROM elig e JOIN tr ON tr.run_id = e.run_id AND tr.episode = e.episode
  GROUP BY e.run_id, e.episode, e.total_reward),
hits AS (
  SELECT g.policy_id, tr.run_id, tr.episode, count(*) AS k
  FROM tr JOIN elig e ON tr.run_id = e.run_id AND tr.episode = e.episode
  JOIN greedy g ON g.state = tr.state AND g.greedy_action = tr.action
  GROUP BY g.policy_id, tr.run_id, tr.episode),
m AS (
  SELECT h.policy_id, count(*) AS matched, sum(ew.w * ew.total_reward) AS ws
  FROM hits h JOIN ew ON h.run_id = ew.run_id AND h.episode = ew.episode
  WHERE h.k = ew.n GROUP BY h.policy_id)
SELECT p.policy_id, (SELECT count(*) FROM elig) AS episodes, coalesce(m.matched, 0) AS matched,
       coalesce(m.ws, 0.0) / nullif((SELECT count(*) FROM elig), 0) AS estimate
FROM (SELECT DISTINCT policy_id FROM action_values) p LEFT JOIN m ON p.policy_id = m.policy_id"""

LATEST_COMPLETE_WEIGHTS = """
WITH c AS (
  SELECT policy_id, max(version) AS version FROM (
    SELECT policy_id, version FROM policy_weights
    WHERE (role, tensor) IN (('online', 'w1'), ('online', 'w2'), ('target', 'w1'),
                             ('target', 'w2'))
    GROUP BY policy_id, version HAVING count(DISTINCT (role, tensor)) = 4)
  GROUP BY policy_id)
SELECT w.policy_id, w.version, w.role, w.tensor, w.shape, w.vals
FROM policy_weights w JOIN c ON w.policy_id = c.policy_id AND w.version = c.version
WHERE (w.role, w.tensor) IN (('online', 'w1'), ('online', 'w2'), ('target', 'w1'),
                             ('target', 'w2'))"""

SOFT_UPDATE_WEIGHTS = """
WITH l AS (""" + LATEST_COMPLETE_WEIGHTS + """),
pr AS (
  SELECT o.policy_id, o.tensor, o.version, t.shape, o.vals AS ov, t.vals AS tv
  FROM l o JOIN l t ON o.policy_id = t.policy_id AND o.tensor = t.tensor
  WHERE o.role = 'online' AND t.role = 'target')
SELECT policy_id, tensor, version + 1 AS version, 'target' AS role, shape,
  list_transform(range(1, len(ov) + 1), lambda i: 0.001 * ov[i] + 0.999 * tv[i]) AS vals
FROM pr"""

RUN_QUALITY_REPORT = _TRANSITIONS + """
, ps AS (
  SELECT run_id, t, any_value(env) AS env, count(*) AS records,
         count(DISTINCT step_id) AS versions,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(logged_at) > 3600000000)
           AS late
  FROM step_log GROUP BY run_id, t)
SELECT ps.run_id, any_value(ps.env) AS env, sum(records) AS records,
       sum(records) - sum(versions) AS redeliveries,
       count(*) FILTER (WHERE versions > 1) AS corrected_steps,
       count(*) FILTER (WHERE win.reason IS NULL) AS clean_steps,
       count(*) FILTER (WHERE win.reason IS NOT NULL) AS quarantined_steps,
       sum(late) AS late_records
FROM ps JOIN win ON ps.run_id = win.run_id AND ps.t = win.t
GROUP BY ps.run_id"""

POLICY_ACTION_CALIBRATION = _TRANSITIONS + """
, cells AS (
  SELECT policy_id, state, action, count(*) AS rows, avg(action_prob) AS mean_logged_prob
  FROM tr WHERE env = 'lake' AND policy_id IS NOT NULL GROUP BY policy_id, state, action)
SELECT policy_id, state, action, rows,
       rows / sum(rows) OVER (PARTITION BY policy_id, state) AS share, mean_logged_prob
FROM cells"""

# Each pole policy's newest complete network as four flat tensors.
_NETS = """
, lw AS (""" + LATEST_COMPLETE_WEIGHTS + """),
nets AS (
  SELECT policy_id,
    any_value(vals) FILTER (WHERE role = 'online' AND tensor = 'w1') AS ow1,
    any_value(vals) FILTER (WHERE role = 'online' AND tensor = 'w2') AS ow2,
    any_value(vals) FILTER (WHERE role = 'target' AND tensor = 'w1') AS tw1,
    any_value(vals) FILTER (WHERE role = 'target' AND tensor = 'w2') AS tw2
  FROM lw GROUP BY policy_id)
"""

POLE_Q_VALUES = _TRANSITIONS + _NETS + """
, h AS (
  SELECT tr.run_id, tr.t, tr.policy_id, nets.ow2 AS w2,
    list_transform(range(64), lambda j: tanh(obs[1] * ow1[j + 1] + obs[2] * ow1[64 + j + 1]
      + obs[3] * ow1[128 + j + 1] + obs[4] * ow1[192 + j + 1])) AS h
  FROM tr JOIN nets ON tr.policy_id = nets.policy_id WHERE tr.env = 'pole'),
q AS (
  SELECT run_id, t, policy_id,
    [list_sum(list_transform(range(64), lambda j: h[j + 1] * w2[2 * j + 1])),
     list_sum(list_transform(range(64), lambda j: h[j + 1] * w2[2 * j + 2]))] AS q
  FROM h)
SELECT run_id, t, policy_id, q, CASE WHEN q[2] > q[1] THEN 1 ELSE 0 END AS greedy FROM q"""

DOUBLE_Q_TARGETS = _TRANSITIONS + _NETS + """
, h AS (
  SELECT tr.run_id, tr.t, tr.policy_id, tr.reward, tr.done, nets.ow2, nets.tw2,
    list_transform(range(64), lambda j: tanh(next_obs[1] * ow1[j + 1]
      + next_obs[2] * ow1[64 + j + 1] + next_obs[3] * ow1[128 + j + 1]
      + next_obs[4] * ow1[192 + j + 1])) AS ho,
    list_transform(range(64), lambda j: tanh(next_obs[1] * tw1[j + 1]
      + next_obs[2] * tw1[64 + j + 1] + next_obs[3] * tw1[128 + j + 1]
      + next_obs[4] * tw1[192 + j + 1])) AS ht
  FROM tr JOIN nets ON tr.policy_id = nets.policy_id WHERE tr.env = 'pole'),
s AS (
  SELECT run_id, t, policy_id, reward, done,
    list_sum(list_transform(range(64), lambda j: ho[j + 1] * ow2[2 * j + 1])) AS o0,
    list_sum(list_transform(range(64), lambda j: ho[j + 1] * ow2[2 * j + 2])) AS o1,
    list_sum(list_transform(range(64), lambda j: ht[j + 1] * tw2[2 * j + 1])) AS g0,
    list_sum(list_transform(range(64), lambda j: ht[j + 1] * tw2[2 * j + 2])) AS g1
  FROM h)
SELECT run_id, t, policy_id, CASE WHEN o1 > o0 THEN 1 ELSE 0 END AS best_next_action,
  reward + CASE WHEN done THEN 0.0
                ELSE 0.99 * CASE WHEN o1 > o0 THEN g1 ELSE g0 END END AS target
FROM s"""

STREAM_EPISODE_SUMMARY = _TRANSITIONS + """
SELECT run_id, episode, env, total_reward, steps, first_t, last_t FROM ep WHERE finished"""

# Tabular Q-learning per lake run as a recursion over each run's steps in t order; the
# table is a 64-value list indexed by state * 4 + action.
LAKE_Q_LEARNING_JOB = _TRANSITIONS.replace("WITH win AS (", "WITH RECURSIVE win AS (", 1) + """
, s AS (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY t) AS BIGINT) AS k,
         state, action, reward, next_state
  FROM tr WHERE env = 'lake'),
f(run_id, k, q, touched) AS (
  SELECT run_id, CAST(0 AS BIGINT), list_transform(range(64), lambda i: CAST(0 AS DOUBLE)),
         list_transform(range(64), lambda i: false)
  FROM (SELECT DISTINCT run_id FROM s)
  UNION ALL
  SELECT f.run_id, f.k + 1,
    list_transform(range(64), lambda i: CASE WHEN i = s.state * 4 + s.action
      THEN f.q[i + 1] + CAST(0.85 AS DOUBLE) * (s.reward
           + CAST(0.99 AS DOUBLE) * list_max(f.q[s.next_state * 4 + 1:s.next_state * 4 + 4])
           - f.q[i + 1])
      ELSE f.q[i + 1] END),
    list_transform(range(64), lambda i: f.touched[i + 1] OR i = s.state * 4 + s.action)
  FROM f JOIN s ON s.run_id = f.run_id AND s.k = f.k + 1),
last AS (
  SELECT run_id, q, touched FROM f
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY k DESC) = 1),
cells AS (SELECT run_id, q, touched, unnest(range(64)) AS c FROM last)
SELECT run_id, CAST(c // 4 AS INTEGER) AS state, CAST(c % 4 AS INTEGER) AS action, q[c + 1] AS q
FROM cells WHERE touched[c + 1]"""

STREAM_Q_LEARNING = LAKE_Q_LEARNING_JOB

# Fitted Q iteration: 20 sweeps of averaged one-step targets, the table as a 64-value list.
FITTED_Q_ITERATION = _TRANSITIONS.replace("WITH win AS (", "WITH RECURSIVE win AS (", 1) + """
, agg AS (
  SELECT state * 4 + action AS c, next_state, done, count(*) AS n, sum(reward) AS r
  FROM tr WHERE env = 'lake' GROUP BY ALL),
cell AS (
  SELECT c, sum(n) AS rows, sum(r) AS rsum,
         list({'s1': next_state, 'w': CASE WHEN done THEN 0 ELSE n END}) AS pairs
  FROM agg GROUP BY c),
grid AS (
  SELECT g.range AS c, coalesce(cell.rows, 0) AS rows,
         CAST(coalesce(cell.rsum, 0) AS DOUBLE) AS rsum, cell.pairs
  FROM range(64) g LEFT JOIN cell ON cell.c = g.range),
consts AS (
  SELECT list(rows ORDER BY c) AS rows, list(rsum ORDER BY c) AS rsum,
         list(pairs ORDER BY c) AS pairs FROM grid),
it(k, q) AS (
  SELECT 0, list_transform(range(64), lambda i: CAST(0 AS DOUBLE))
  UNION ALL
  SELECT it.k + 1, list_transform(range(64), lambda i: CASE WHEN consts.rows[i + 1] > 0
    THEN (consts.rsum[i + 1] + CAST(0.99 AS DOUBLE) * coalesce(list_sum(list_transform(
          consts.pairs[i + 1], lambda p: p.w * list_max(it.q[p.s1 * 4 + 1:p.s1 * 4 + 4]))),
          CAST(0 AS DOUBLE))) / consts.rows[i + 1]
    ELSE CAST(0 AS DOUBLE) END)
  FROM it, consts WHERE it.k < 20)
SELECT CAST(cell.c // 4 AS INTEGER) AS state, CAST(cell.c % 4 AS INTEGER) AS action,
       CAST(cell.rows AS BIGINT) AS rows, it.q[cell.c + 1] AS q
FROM cell, it WHERE it.k = 20"""

# Greedy-policy evaluation: 99 sweeps of V over each policy's matching rows, start-weighted.
EVALUATE_GREEDY_POLICY = _TRANSITIONS.replace("WITH win AS (", "WITH RECURSIVE win AS (", 1) \
    + _QGRID + """
, agg AS (
  SELECT g.policy_id, tr.state, tr.next_state, tr.done, count(*) AS n, sum(tr.reward) AS r
  FROM tr JOIN greedy g ON tr.state = g.state AND tr.action = g.greedy_action
  WHERE tr.env = 'lake' GROUP BY ALL),
cell AS (
  SELECT policy_id, state, sum(n) AS rows, sum(r) AS rsum,
         list({'s1': next_state, 'w': CASE WHEN done THEN 0 ELSE n END}) AS pairs
  FROM agg GROUP BY policy_id, state),
grid AS (
  SELECT p.policy_id, g.range AS s, coalesce(cell.rows, 0) AS rows,
         CAST(coalesce(cell.rsum, 0) AS DOUBLE) AS rsum, cell.pairs
  FROM (SELECT DISTINCT policy_id FROM action_values) p CROSS JOIN range(16) g
  LEFT JOIN cell ON cell.policy_id = p.policy_id AND cell.state = g.range),
consts AS (
  SELECT policy_id, list(rows ORDER BY s) AS rows, list(rsum ORDER BY s) AS rsum,
         list(pairs ORDER BY s) AS pairs
  FROM grid GROUP BY policy_id),
it(policy_id, k, v) AS (
  SELECT policy_id, 0, list_transform(range(16), lambda i: CAST(0 AS DOUBLE)) FROM consts
  UNION ALL
  SELECT it.policy_id, it.k + 1, list_transform(range(16), lambda i: CASE WHEN c.rows[i + 1] > 0
    THEN (c.rsum[i + 1] + coalesce(list_sum(list_transform(c.pairs[i + 1],
          lambda p: p.w * it.v[p.s1 + 1])), CAST(0 AS DOUBLE))) / c.rows[i + 1]
    ELSE CAST(0 AS DOUBLE) END)
  FROM it JOIN consts c ON it.policy_id = c.policy_id WHERE it.k < 99),
starts AS (SELECT state, count(*) AS starts FROM tr WHERE env = 'lake' AND step = 0
           GROUP BY state),
fin AS (SELECT policy_id, v FROM it WHERE k = 99)
SELECT fin.policy_id,
  (SELECT sum(fin.v[starts.state + 1] * starts.starts) / sum(starts.starts) FROM starts
   WHERE starts.state BETWEEN 0 AND 15) AS value,
  len(list_filter(c.rows, lambda x: x > 0)) / 16.0 AS coverage
FROM fin JOIN consts c ON fin.policy_id = c.policy_id"""
