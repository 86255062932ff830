"""Jobs that load, update and delete rows in bulk.

Jobs never modify their raw input tables. Each writes its changes in one atomic commit to the
:class:`~railmill.sources.store.TableStore` at ``output_dir``, so an interrupted run leaves no
partial writes and reruns are idempotent.

Loads write tables of the normalised database and can target an existing database. The source then
needs only the feeds being loaded, whose foreign keys are checked against the database.
"""
