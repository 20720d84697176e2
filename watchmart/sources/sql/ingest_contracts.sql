SELECT * FROM user_contracts
