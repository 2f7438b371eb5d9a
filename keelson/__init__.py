"""keelson: classifier training, reward analytics and offline reinforcement
learning as Spark DataFrame jobs.

Subpackages:

* ``sources``   – reading, validating and writing the raw tables
  (passenger manifests, the agent step log, flower files, digit images,
  parameter tables, CSV import/export).
* ``functions`` – Column-level building blocks (reproducible random draws,
  array math, exploration schedules).
* ``operators`` – DataFrame-to-DataFrame operators (features, splits,
  metrics, episode windows, decisions, value learning, networks, images,
  matrices, replay buffers).
* ``plans``     – whole jobs that chain sources and operators and write
  their results (training and scoring jobs, Q-learning jobs).
* ``streaming`` – Structured Streaming versions of the step-log jobs.
"""

__all__ = ["session"]
