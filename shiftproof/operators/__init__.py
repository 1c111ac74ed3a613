"""DataFrame-to-DataFrame transformations.

Data migration    mapping, merge, redaction
Data profiling    profile, type_fit, integrity
Reconciliation    pairs, reconcile, differences, check_names
Schema planning   catalog, type_advice, mapping_review, target_schema, constraints, dependencies,
                  oversight
Stored code       code_objects, translation
Run history       run_reports, load_history, failure_guidance
Logs              service_log, plan_states, alerts
Utilities         keyed, salting, ordering, graphs, small_graphs, shapes
"""
