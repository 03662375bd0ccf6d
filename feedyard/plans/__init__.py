"""The three feed pipelines and the jobs built on them.

``quake_*`` modules load the earthquake CSV feed into an event history
and a warehouse; ``jokes`` and ``persons`` load the two JSON feeds into
upserted tables; ``guards`` reports rejected fetches across all feeds.
"""
