"""DataFrame-in, DataFrame-out operators over the stored tables and decoded commands.

- ``lookups``, ``listing``: key lookups as semi-joins, filtered listings, pages, per-user histories
- ``joins``, ``intervals``: dimension joins, overlap chains, interval joins bucketed by time
- ``reports``, ``quantiles``, ``approx``: aggregate reports, exact per-group order statistics,
  sketch-based estimates
- ``scan``: running maxima and sums per key that split hot keys across tasks
- ``audits``: constraint audits and row checks (fields, uniqueness, references)
- ``changes``: administrative writers (create, patch, overwrite, delete)
- ``booking``, ``admission``: screening, sequential admission, cancels, check-ins, the no-show sweep
- ``deadlines``: reminders and no-show marking per run window
- ``lifecycle``: the replay of requests and deadlines in time order
- ``risk``, ``forecast``: the no-show model and the demand forecast
"""
