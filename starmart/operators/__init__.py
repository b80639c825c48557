"""DataFrame transformations used to compose the jobs in `starmart.plans`."""
