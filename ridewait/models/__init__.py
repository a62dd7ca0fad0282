"""Models trained on ride history: wait times, ETAs, no-pickup risk, demand and zone clusters."""
