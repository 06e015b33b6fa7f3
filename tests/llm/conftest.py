from hypothesis import settings

# Disable deadlines: examples compete with Spark for CPU, so their timings are unreliable.
settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")
