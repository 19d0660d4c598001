"""Structured Streaming jobs that incrementally update tables as files arrive in an input folder.

Each job takes a session, an input folder and an output folder. By default it processes all available files, stops
and returns its table. When restarted with the same output folder, it resumes from its checkpoint. With
``TriggerConfig(every=...)`` it keeps running. Every row is counted exactly once across batches and restarts, no
matter how late it arrives, so no job uses a watermark. ``sql/`` specifies the final table contents in plain SQL
where possible.
"""
