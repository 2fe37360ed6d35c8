"""Job plans: compose operators over stored tables into the warehouse build,
the published queries and the daily load."""
