"""Job plans: wiring of loaders, reports and writers into runnable jobs."""
