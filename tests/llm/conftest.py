from hypothesis import HealthCheck, settings

# Generate deterministic examples and disable timing checks, which are flaky under load.
settings.register_profile(
    "repeatable",
    max_examples=500,
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")
